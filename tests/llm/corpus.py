"""Small synthetic corpora for testing the corpus operators."""

import random
import re

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
_SYLLABLES = "ka lo mi ren tu sa vo né pi da gu zel or an ß ти".split()
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "size key count copies copy row place bits node bucket fingerprint component_id score "
    "predicted ids length piece lane offset start kept spans line_no n_lines n_words label "
    "toxic _slice _serial col pos"
).split()


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed, num_words, line_words=0):
    """Generate ``num_words`` synthetic words, with a line break after every ``line_words`` words."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    ]
    step = line_words or max(num_words, 1)
    return "\n".join(
        " ".join(words[start : start + step]) for start in range(0, num_words, step)
    )


def replace_random_words(text, seed, num_replacements):
    """Return ``text`` with randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(num_replacements):
        words[rng.randrange(len(words))] = f"x{rng.randrange(10**6)}"
    return " ".join(words)


def documents(spark, texts, num_partitions=3):
    """Build a documents DataFrame from texts (IDs start at 0) or ``(doc_id, text[, source])`` tuples."""
    rows = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(texts)
    ]
    records = [
        (row[0], row[1], "xx", (*row, "web")[2], len(row[1] or "")) for row in rows
    ]
    return spark.createDataFrame(records, SCHEMA).repartition(num_partitions)


def with_conflicting_columns(docs_df):
    return docs_df.selectExpr(
        "*", *(f"'extra' AS `{name}`" for name in CONFLICTING_COLUMN_NAMES)
    )


LONG_TEXT = generate_text("long", 220_000, line_words=40)
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n\x0b\x0c\r "),
    (4, "One"),
    (5, "ÀB c\u00a0d \u2003e\x00f 😀 <|endoftext|> it's  12.5, \x02\n\n end "),
    (6, LONG_TEXT),
    (7, "z" * 5000 + " tail"),
    (8, generate_text(8, 60, 12)),
    (8, generate_text(8, 60, 12)),
    (9, "a lesser text under a repeated id"),
    (9, "the greater text under a repeated id"),
    (None, "a row without an id"),
    (-5, generate_text(8, 60, 12), None),
    (2**62, generate_text(10, 30), None),
]


def deduplicate_texts_by_id(rows):
    """Return the lexicographically greatest text for each non-null ID, sorted by ID."""
    texts_by_id = {}
    for doc_id, text, *_ in rows:
        if doc_id is not None:
            texts_by_id[doc_id] = max(text or "", texts_by_id.get(doc_id, ""))
    return dict(sorted(texts_by_id.items()))


def collect_by_id(df):
    rows = df.collect()
    rows_by_id = {row.doc_id: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id
