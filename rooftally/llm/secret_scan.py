"""Detect secrets in text with Spark SQL, using a random forest to filter out false positives.

A high-recall regex extracts candidates. A forest trained on labelled findings classifies them by
length, character transitions, dictionary coverage, path and surrounding words. Its trees are
compiled into ``CASE`` expressions, so a scan reads the texts once and shuffles only findings.

Context keywords that precede secrets or harmless strings are also learned from the findings, so
the scan is not limited to the English keywords listed here.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    concat_ws,
    desc,
    explode_outer,
    expr,
    get,
    greatest,
    inline,
    lit,
    lower,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from rooftally.llm.frames import deduplicate_by_key, materialize
from rooftally.operators.columns import compute_once

# Maximum number of labelled findings to train on, sampled deterministically by hash.
MAX_TRAINING_ROWS = 20_000
DICTIONARY_WORDS = 2000
_CONTEXT_CHARACTERS = 40
# A word becomes a keyword if its secret rate is over this many standard errors from the base rate.
_STANDARD_ERRORS = 3
_UNTRAINED_MODEL_SQL = (
    "if(features.length > 0, raise_error('No labelled findings to judge by'), 0)"
)

# Candidate formats: a private key, a quoted or assigned value, the password in a URL, or any long
# run of characters used by encodings such as base64.
_CANDIDATE_REGEXES = (
    r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[\w+/=\s]++-----END [A-Z ]{0,20}PRIVATE KEY-----",
    r"""(?<=["'])(?<=[=:] ?["'])[^\s"']{8,}+(?=["'])""",
    r"""(?<==)[^\s"'&;,=]{8,}+={0,2}""",
    r"(?<=:)[^\s:@/]{6,}+(?=@)",
    r"(?<![+/_-])[\w+/-]{16,}+(?:\.[\w-]{8,}+){0,2}(?:={1,2}(?![^\s\"',;]))?",
)
CANDIDATE_PATTERN = f"(?<![A-Za-z0-9])(?:{'|'.join(_CANDIDATE_REGEXES)})"
# Keywords that indicate a credential, and keywords that indicate a similar but harmless string.
_SECRET_WORDS = "auth|bearer|credential|key|pass|pwd|secret|token"
_HARMLESS_WORDS = r"build|checksum|commit|digest|etag|example|hash|id|integrity|md5|revision|sha\d*|uuid|version"
# Patterns for paths that usually hold dummy values, and for paths that usually hold real ones.
_SAMPLE_PATHS = "demo|docs?/|example|fixture|mock|readme|sample|test|[.]lock"
_SETTINGS_PATHS = "conf|credential|deploy|secret|settings|[.]env|[.]ini|[.]pem|[.]ya?ml"
# Words common in placeholders and identifiers, added to every dictionary.
_PLACEHOLDER_WORDS = (
    "access change client config default dummy example here insert password placeholder "
    "redacted replace sample secret test token user value xxxx your"
).split()


class ContextKeywords(NamedTuple):
    """Learned keywords that tend to precede a ``secret`` or a ``harmless`` string."""

    secret: Sequence[str] = ()
    harmless: Sequence[str] = ()


@dataclass(frozen=True)
class SecretScanner:
    """A dictionary and a random forest, with one SQL expression per tree (1 predicts a secret)."""

    dictionary: Sequence[str]
    trees: Sequence[str]
    cues: ContextKeywords = ContextKeywords()

    def score(self, candidates: DataFrame) -> DataFrame:
        """Add ``score``, the fraction of trees predicting a secret, to ``find_candidates`` rows."""
        votes = expr(" + ".join(self.trees))
        featurized = compute_once(
            candidates, features=_build_features(self.dictionary, self.cues)
        )
        return featurized.withColumn("score", votes / len(self.trees)).drop("features")

    def scan(
        self, docs: DataFrame, path: str = "source", threshold: float = 0.5
    ) -> DataFrame:
        """Scan documents for secrets and return ``doc_id, n_candidates, n_secrets, secrets``.

        ``secrets`` is an array of ``start, length, score``, where ``start`` is a zero-based offset
        in code points. A candidate is a secret if its score is at least ``threshold``. The secret
        values are not included in the result.

        Null or empty texts have no candidates, a null path is treated as empty, and texts are never
        truncated. Rows with a null ``doc_id`` are dropped and the rest are deduplicated on it (see
        ``deduplicate_by_key``). Empty input gives empty output. Other columns are not read.
        """
        docs = deduplicate_by_key(
            docs.select("doc_id", "text", col(path).alias("path"))
        )
        scored = self.score(find_candidates(docs, "path")).select(
            "doc_id", struct("start", "length", "score").alias("finding")
        )
        secret = when(col("finding.score") >= threshold, col("finding"))
        return (
            scored.unionByName(docs.select("doc_id"), allowMissingColumns=True)
            .groupBy("doc_id")
            .agg(
                F.count("finding").alias("n_candidates"),
                F.count(secret).alias("n_secrets"),
                sort_array(collect_list(secret)).alias("secrets"),
            )
        )


def find_candidates(docs: DataFrame, path: str = "source") -> DataFrame:
    """Extract candidate secrets as ``doc_id, path, start, length, candidate, before, after``.

    ``doc_id`` must be unique. The ``before`` and ``after`` context extends into the adjacent
    candidates, because a long variable name is itself a candidate.
    """
    texts = docs.select("doc_id", "text", col(path).cast("string").alias("path"))
    matches = compute_once(
        texts, found=regexp_extract_all("text", lit(CANDIDATE_PATTERN), 0)
    )
    with_gaps = compute_once(
        matches.filter(size("found") > 0), gaps=split("text", CANDIDATE_PATTERN)
    )

    def add_context(candidate: Column, index: Column) -> Column:
        gap = get("gaps", index)
        context_length = lit(_CONTEXT_CHARACTERS)
        before = concat_ws("", get("found", index - 1), gap)
        after = concat_ws("", get("gaps", index + 1), get("found", index + 1))
        return struct(
            index.alias("number"),
            F.length(gap).alias("gap"),
            F.length(candidate).alias("length"),
            candidate.alias("candidate"),
            F.right(before, context_length).alias("before"),
            F.left(after, context_length).alias("after"),
        )

    window = Window.partitionBy("doc_id").orderBy("number")
    return (
        with_gaps.select("doc_id", "path", inline(transform("found", add_context)))
        .withColumn(
            "start", F.sum(col("gap") + col("length")).over(window) - col("length")
        )
        .select("doc_id", "path", "start", "length", "candidate", "before", "after")
    )


def frequent_words(docs: DataFrame, count: int = DICTIONARY_WORDS) -> list[str]:
    """Return the most frequent runs of 4 to 20 lower-case ASCII letters; ties sort by word."""
    words = regexp_extract_all("text", lit("[a-z]{4,20}"), 0)
    counts = (
        docs.select(explode_outer(words).alias("word")).groupBy("word").count().dropna()
    )
    return [
        row.word for row in counts.orderBy(desc("count"), "word").limit(count).collect()
    ]


def fit_scanner(
    findings: DataFrame,
    dictionary: Sequence[str] = (),
    *,
    trees: int = 25,
    max_depth: int = 8,
    max_training_rows: int = MAX_TRAINING_ROWS,
    seed: int = 0,
) -> SecretScanner:
    """Train a scanner on ``findings``: ``candidate, before, after, path`` and boolean ``is_secret``.

    Findings with a null candidate or label are ignored. If none remain, no forest is trained and
    the returned scanner raises an error on the first candidate it scores.
    """
    columns = ["candidate", "before", "after", "path", "is_secret"]
    labelled = findings.select(columns).dropna(subset=["candidate", "is_secret"])
    sample = materialize(
        labelled.orderBy(xxhash64(*columns), *columns).limit(max_training_rows)
    )
    if sample.isEmpty():
        return SecretScanner(dictionary, [_UNTRAINED_MODEL_SQL])
    keywords = _learn_context_keywords(sample)
    train_df = materialize(
        compute_once(sample, features=_build_features(dictionary, keywords)).select(
            "features.*", col("is_secret").cast("double").alias("label")
        )
    )
    feature_names = train_df.columns[:-1]
    forest = RandomForestClassifier(
        numTrees=trees, maxDepth=max_depth, minInstancesPerNode=3, seed=seed
    ).fit(
        VectorAssembler(inputCols=feature_names, outputCol="features").transform(
            train_df
        )
    )
    tree_dumps = (iter(tree.toDebugString.splitlines()[1:]) for tree in forest.trees)
    return SecretScanner(
        dictionary,
        [_tree_to_sql(lines, feature_names) for lines in tree_dumps],
        keywords,
    )


def _learn_context_keywords(findings: DataFrame) -> ContextKeywords:
    """Find the preceding words whose secret rate differs significantly from the base rate."""
    secret_rate = avg(col("is_secret").cast("int"))
    base_rate = findings.agg(secret_rate).first()[0]
    word_stats = findings.groupBy(_preceding_word().alias("word")).agg(
        ((secret_rate - base_rate) * sqrt(F.count("*"))).alias("lean")
    )
    threshold = _STANDARD_ERRORS * (base_rate * (1 - base_rate)) ** 0.5
    significant = sorted(
        word_stats.filter((col("word") != "") & (F.abs("lean") > threshold)).collect()
    )
    return ContextKeywords(
        secret=[row.word for row in significant if row.lean > 0],
        harmless=[row.word for row in significant if row.lean < 0],
    )


def _preceding_word() -> Column:
    """Extract the lower-cased word directly before a candidate, or an empty string if none."""
    before = lower(coalesce("before", lit("")))
    return regexp_extract(before, r"(?<!\p{L})(\p{L}++)\P{L}{1,8}$", 1)


def _build_features(dictionary: Sequence[str], keywords: ContextKeywords) -> Column:
    """Build the model features for a candidate as a struct of doubles."""
    candidate = col("candidate")
    length = greatest(F.length("candidate"), lit(1))
    before, after, path = (
        lower(coalesce(c, lit(""))) for c in ("before", "after", "path")
    )

    def match_rate(pattern: str) -> Column:
        return regexp_count(candidate, lit(pattern)) / length

    def follows_keyword(pattern: str, learned_words: Sequence[str]) -> Column:
        return before.rlike(rf"{pattern}\W{{1,8}}$") | _preceding_word().isin(
            *learned_words
        )

    features = {
        "length": length,
        "transitions": match_rate("[a-z]+|[A-Z]+|[0-9]+|[^A-Za-z0-9]+"),
        "digit_transitions": match_rate("[0-9](?=[A-Za-z])|[A-Za-z](?=[0-9])"),
        "repeats": match_rate(r"(.)(?=\1)"),
        "digits": match_rate("[0-9]"),
        "separators": match_rate("[-_/.]"),
        "dictionary_coverage": _dictionary_coverage(dictionary),
        "sample_path": path.rlike(_SAMPLE_PATHS),
        "settings_path": path.rlike(_SETTINGS_PATHS),
        "secret_word_before": follows_keyword(
            rf"(?:{_SECRET_WORDS})\w*", keywords.secret
        ),
        "harmless_word_before": follows_keyword(
            f"(?<![a-z])(?:{_HARMLESS_WORDS})", keywords.harmless
        ),
        "assigned": before.rlike(r"""[=:] ?["']?$"""),
        "host_after": after.startswith("@") & before.contains("://"),
        "secret_word_near": concat_ws(" ", before, after).rlike(_SECRET_WORDS),
    }
    return struct(
        *(value.cast("double").alias(name) for name, value in features.items())
    )


def _dictionary_coverage(dictionary: Sequence[str]) -> Column:
    """Compute the fraction of a candidate's character 4-grams that occur in a dictionary word."""
    words = " ".join([*dictionary, *_PLACEHOLDER_WORDS]).lower()
    # The n-grams contain only letters, so they need no escaping. Spark hashes long IN lists.
    ngrams = ", ".join(
        f"'{ngram}'" for ngram in sorted(set(re.findall("(?=([a-z]{4}))", words)))
    )
    candidate_ngrams = "regexp_extract_all(lower(candidate), '(?=([a-z]{4}))', 1)"
    num_matches = expr(f"size(filter({candidate_ngrams}, run -> run IN ({ngrams})))")
    return num_matches / greatest(F.length("candidate") - 3, lit(1))


def _tree_to_sql(lines: Iterator[str], feature_names: Sequence[str]) -> str:
    """Compile the next subtree of a tree's debug string to SQL over the ``features`` struct."""
    line = next(lines)
    if leaf := re.search(r"Predict: (\d)", line):
        return leaf[1]
    feature, threshold = re.search(r"feature (\d+) <= (\S+)\)", line).groups()
    left = _tree_to_sql(lines, feature_names)
    _ = next(lines)
    right = _tree_to_sql(lines, feature_names)
    return f"CASE WHEN features.{feature_names[int(feature)]} <= {threshold}D THEN {left} ELSE {right} END"
