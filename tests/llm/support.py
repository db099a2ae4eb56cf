"""Small synthetic corpora and helpers for testing the text operators."""

import random

from pyspark.sql.functions import create_map, lit

from tillhouse.llm.corpus import CORPUS_TABLES
from tillhouse.session import create_summary_df

SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe ri sa tu vé wö".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "Two Words",
    "Ünïcödé 😀 漢字 İ ß\x00\x1c\x85\xa0end",
    "it's  they'll\n\n'd 12,5 --",
    "x" * 5000,
]


def prose(seed, words=60):
    """Generate deterministic synthetic text with little word overlap between seeds."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4))) for _ in range(words)
    )


def make_documents_df(spark, texts):
    """Build a documents DataFrame from ``(doc_id, text)`` pairs or plain texts numbered from 0."""
    rows = [
        text if isinstance(text, tuple) else (doc_id, text)
        for doc_id, text in enumerate(texts)
    ]
    return create_summary_df(spark, rows, "doc_id bigint, text string")


def make_edge_case_rows():
    """Return rows covering edge-case texts, a very long text, a duplicate row, a duplicate ID and a null ID."""
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (50, prose("long", 60_000)),
        (None, prose("nameless")),
    ]
    return [*rows, (51, prose("twice")), (51, prose("twice")), (51, prose("other"))]


def with_conflicting_columns(df, *column_names):
    """Add columns that collide with an operator's own, plus a map column and a name that needs quoting."""
    edge_case_columns = {"a.b c": lit(1), "tags": create_map(lit("k"), lit("v"))}
    return df.withColumns(dict.fromkeys(column_names, lit("mine")) | edge_case_columns)


def write_corpus(spark, output_dir, **tables):
    """Write all corpus tables as Parquet. Tables that are not provided are written empty."""
    for name, ddl in CORPUS_TABLES.items():
        create_summary_df(spark, tables.get(name, []), ddl).write.parquet(
            f"{output_dir}/{name}.parquet"
        )
    return str(output_dir)


def uses_python_udf(df, capsys):
    df.explain()
    plan = capsys.readouterr().out
    return any(node in plan for node in ("EvalPython", "InArrow", "InPandas"))
