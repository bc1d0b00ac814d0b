"""A generative label model for weak supervision (after Ratner et al., 2016), needing few labels.

Votes are generated by a latent class. Each labelling function (LF) fires with its own probability
per class, and may also depend on one other LF. These dependencies form the tree that maximizes
conditional mutual information (Chow and Liu, 1968), so that correlated LFs are not double-counted.
Fitting needs only the count of each vote pattern, regardless of the number of documents.
"""

from dataclasses import dataclass

import numpy as np

_MAX_ITERATIONS = 500
_TOLERANCE = 1e-5
# Prior firing rates of an LF on clean and on flagged documents.
_PRIOR_RATES = np.array([0.01, 0.3])
_PRIOR_PSEUDOCOUNT = 2.0
# At full weight, many unlabelled rows bias the classes towards confounders such as language.
# Cap their total weight at this fraction of the labelled rows' weight (Nigam et al., 2000).
_UNLABELLED_WEIGHT = 0.5


@dataclass(frozen=True)
class LabelModel:
    """The parameters of a fitted label model.

    ``rates[c, v, p]`` is the probability that LF ``v`` fires in class ``c`` given that its parent
    votes ``p``. ``joint[c, v, w, a, b]`` is the expected number of documents of class ``c`` on
    which LFs ``v`` and ``w`` vote ``a`` and ``b``. The first LF is the root and its own parent.
    """

    prior: np.ndarray
    parents: np.ndarray
    rates: np.ndarray
    joint: np.ndarray

    @property
    def accuracies(self) -> np.ndarray:
        """The true negative rate and true positive rate of each LF."""
        counts = np.einsum("cvvaa->vca", self.joint)
        return np.einsum("vcc->vc", counts / counts.sum(axis=2, keepdims=True))

    @property
    def dependence(self) -> np.ndarray:
        """The pairwise mutual information between LFs, conditioned on the class."""
        return _conditional_mutual_information(self.joint)

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of class 1 for each row of binary votes."""
        rates = self.rates[:, np.arange(len(self.parents)), votes[:, self.parents]]
        log_likelihood = np.log(np.where(votes, rates, 1 - rates)).sum(axis=2)
        return sigmoid(
            log_likelihood[1]
            - log_likelihood[0]
            + np.log(self.prior[1] / self.prior[0])
        )


def fit_label_model(
    votes: np.ndarray, counts: np.ndarray, label_counts: np.ndarray
) -> LabelModel:
    """Fit by expectation-maximization to the patterns in ``votes``, which occur ``counts`` times.

    ``label_counts`` holds, per pattern, the number of documents labelled as class 0 and class 1;
    it may be all zeros. Unlabelled documents are initialized to class 1 if at least two LFs fire.
    """
    unlabelled_counts = counts - label_counts.sum(axis=1)
    if label_counts.sum(axis=0).all():
        unlabelled_counts = unlabelled_counts * min(
            1, _UNLABELLED_WEIGHT * label_counts.sum() / max(unlabelled_counts.sum(), 1)
        )
    posterior = (votes.sum(axis=1) >= 2).astype(float)
    for _ in range(_MAX_ITERATIONS):
        expected_counts = unlabelled_counts[:, None] * np.column_stack(
            [1 - posterior, posterior]
        )
        model = _maximize_likelihood(votes, label_counts + expected_counts)
        prev_posterior = posterior
        posterior = model.posterior(votes)
        if np.allclose(prev_posterior, posterior, rtol=0, atol=_TOLERANCE):
            break
    return model


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute ``1 / (1 + exp(-values))`` without overflow."""
    return 0.5 + 0.5 * np.tanh(values / 2)


def _maximize_likelihood(votes: np.ndarray, weights: np.ndarray) -> LabelModel:
    """Run the M-step: estimate the model from vote patterns and their per-class ``weights``."""
    lf_idx = np.arange(votes.shape[1])
    one_hot = np.stack([1 - votes, votes], axis=2).reshape(len(votes), 2 * len(lf_idx))
    joint = np.stack([(one_hot.T * weight) @ one_hot for weight in weights.T])
    joint = joint.reshape(2, len(lf_idx), 2, len(lf_idx), 2).transpose(0, 1, 3, 2, 4)
    prior_probs = np.column_stack([1 - _PRIOR_RATES, _PRIOR_RATES])
    joint = (
        joint
        + _PRIOR_PSEUDOCOUNT
        * np.einsum("ca,cb->cab", prior_probs, prior_probs)[:, None, None]
    )

    parents = _maximum_spanning_tree(_conditional_mutual_information(joint))
    parent_joint = joint[:, parents, lf_idx]
    parent_joint[:, 0] = parent_joint[:, 0].sum(axis=1, keepdims=True)
    rates = parent_joint[..., 1] / parent_joint.sum(axis=3)
    return LabelModel(
        joint[:, 0, 0].sum(axis=(1, 2)) / joint[:, 0, 0].sum(), parents, rates, joint
    )


def _conditional_mutual_information(joint: np.ndarray) -> np.ndarray:
    expected = joint.sum(axis=4, keepdims=True) * joint.sum(axis=3, keepdims=True)
    expected /= joint.sum(axis=(3, 4), keepdims=True)
    return (joint * np.log(joint / expected)).sum(axis=(0, 3, 4)) / joint[:, 0, 0].sum()


def _maximum_spanning_tree(weights: np.ndarray) -> np.ndarray:
    """Return each node's parent in a maximum spanning tree rooted at node 0 (Prim's algorithm)."""
    parents = np.zeros(len(weights), np.intp)
    in_tree = np.arange(len(weights)) == 0
    while not in_tree.all():
        cut_weights = np.where(in_tree[:, None] & ~in_tree, weights, -np.inf)
        parent, child = np.unravel_index(cut_weights.argmax(), cut_weights.shape)
        parents[child], in_tree[child] = parent, True
    return parents
