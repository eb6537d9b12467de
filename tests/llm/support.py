"""Helpers for building small test corpora. All text is synthetic."""

import random
from functools import cache

import pyarrow as pa

DOCUMENT_SCHEMA = pa.schema({"doc_id": pa.int64(), "text": pa.string()})

# Column names that the operators use internally, plus two that require quoting.
CLASHING_COLUMNS = (
    "id key _key variant fields found runs n row label score fingerprint component_id n_words "
    "licenses removed kept shard copy total place page vector rank a.b c`d"
).split()


@cache
def _vocabulary():
    rng = random.Random(0)
    return [
        "".join(rng.choices("aeioubdklmnrstéж", k=rng.randint(2, 8)))
        for _ in range(3000)
    ]


def generate_prose(num_words, seed=0):
    """Generate random text. Texts from different seeds share no long passages."""
    return " ".join(random.Random(seed).choices(_vocabulary(), k=num_words))


def edge_case_texts():
    """Return null, empty, blank, short, non-Latin, periodic, very long and duplicate texts."""
    return [
        None,
        "",
        " \t\r\n\x0b\x0c ",
        "a",
        "One two THREE",
        "One two THREE",
        "naïve İstanbul ΣΊΣΥΦΟΣ 東京 🙂🙂 \x00 x\u00a0y\u2003 z\x1c\x1f end  ",
        "it's  they'll   go\n\n  12,345.6 <|endoftext|> </s>",
        "ab" * 700,
        "a" * 1001,
        generate_prose(30_000, seed=-1),
    ]


def edge_case_rows():
    """Return edge-case (doc_id, text) rows, including a duplicate row, a duplicate ID and null IDs."""
    extra_rows = [
        (3, "a"),
        (4, generate_prose(20, 77)),
        (None, generate_prose(20, 77)),
        (None, None),
        (-(2**40), "b"),
    ]
    return [*enumerate(edge_case_texts()), *extra_rows]


def documents(spark, rows):
    """Create a (doc_id, text) DataFrame with three partitions."""
    table = pa.Table.from_pylist(
        [dict(zip(DOCUMENT_SCHEMA.names, row)) for row in rows], DOCUMENT_SCHEMA
    )
    return spark.createDataFrame(table).repartition(3)


def with_clashing_columns(df):
    """Add any missing ``CLASHING_COLUMNS`` to ``df``, using each column's name as its value."""
    extra_columns = [name for name in CLASHING_COLUMNS if name not in df.columns]
    return df.selectExpr(
        "*", *(f"'{name}' AS `{name.replace('`', '``')}`" for name in extra_columns)
    )


def evaluate_column(spark, column, texts):
    """Evaluate ``column``, an expression over ``text``, and return its values in input order."""
    rows = (
        documents(spark, enumerate(texts))
        .select("doc_id", column.alias("value"))
        .toArrow()
    )
    return rows.sort_by("doc_id")["value"].to_pylist()
