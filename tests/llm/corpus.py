"""Helpers for building small test corpora and inspecting query execution."""

import random
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import spark_partition_id

from tests.support import create_df

DOCUMENT_SCHEMA = "doc_id BIGINT, text STRING"
TABLE_SCHEMAS = {
    "documents": dict(
        doc_id=pa.int64(),
        text=pa.string(),
        lang=pa.string(),
        source=pa.string(),
        n_chars=pa.int64(),
    ),
    "pages": dict(page_id=pa.int64(), url=pa.string(), html=pa.string()),
    "embeddings": dict(
        vec_id=pa.int64(), embedding=pa.list_(pa.float32()), label=pa.int32()
    ),
    "benchmark": dict(item_id=pa.int64(), text=pa.string()),
    "labels": dict(doc_id=pa.int64(), quality=pa.int32(), toxic=pa.int32()),
}
# Names that collide with the operators' internal or output columns.
CONFLICTING_COLUMNS = (
    "row _route _echo key document size shard slot range score fingerprint found keep lines copies copy origin "
    "weight target position host path rule verdict split rank vector tile draw votes n_words spans held_out"
).split()


def documents(spark, texts):
    """Create a documents DataFrame from (id, text) pairs or plain texts, which use their index as the id."""
    return create_df(
        spark,
        [
            text if isinstance(text, tuple) else (n, text)
            for n, text in enumerate(texts)
        ],
        DOCUMENT_SCHEMA,
    )


def random_text(rng, n_words, alphabet="abcdefgh"):
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 6))) for _ in range(n_words)
    )


def write_corpus(corpus_dir, extra_columns=(), **tables):
    """Write row tuples as Parquet corpus tables. Omitted tables are written with no rows."""
    for name, columns in TABLE_SCHEMAS.items():
        table = pa.Table.from_pylist(
            [dict(zip(columns, row)) for row in tables.get(name, [])],
            pa.schema(columns),
        )
        for extra_column in extra_columns:
            table = table.append_column(
                extra_column, pa.array(["extra"] * len(table), pa.string())
            )
        pq.write_table(table, Path(corpus_dir) / f"{name}.parquet")
    return str(corpus_dir)


def make_edge_case_tables():
    """Return tables with nulls in every column, empty and very long texts, duplicate rows and duplicate ids."""
    rng = random.Random(1)
    passage = random_text(rng, 30)
    footer = "All Rights Reserved, ÉTÉ"
    suffixes = ["", f"\n{footer}", f"\n\t{footer.lower()} \r"]
    texts = [
        random_text(rng, rng.randint(1, 200)) + rng.choice(suffixes) for _ in range(60)
    ]
    texts += [None, "", " \t\n\n", "12 34 !?", "one", "two words", "日本語のテキスト"]
    texts += ["x" * 70_000, "a\x00b\x0bc\x0cd\x85e\xa0f"]
    texts += [
        passage,
        passage.upper(),
        f"{random_text(rng, 900)} {passage}",
        f"{random_text(rng, 30_000)}\n{footer}\n",
    ]
    languages = ["aa", "aa", None]
    sources = ["a", "b", "é", "", None]
    docs = [
        (n, text, rng.choice(languages), rng.choice(sources), None)
        for n, text in enumerate(texts)
    ]
    docs += [
        docs[3],
        docs[3],
        (5, random_text(rng, 40), "aa", "a", 1),
        (-7, texts[8], None, None, 1),
    ]
    docs += [
        (None, texts[9], "aa", "b", 1),
        (None, random_text(rng, 50), "aa", "b", 1),
        (None,) * 5,
        (None,) * 5,
    ]
    urls = [
        None,
        "",
        "example.com/en/",
        "://",
        "http://COM",
        "http://com/",
        "a://b://x.net/es/",
        "http://x.net?/es/",
    ]
    urls += [
        "https://WWW.Example.com/en/#x",
        "http://badexample.com/en/",
        "http://É.example.com/en/\n",
    ]
    urls += ["ftp://a..net/fr/?", "http://example.com:80/en/", "http://example.com/EN/"]
    urls += ["http://" + "a." * 5000 + "net/fr/" + "b/" * 5000]
    pages = [(n, url, None) for n, url in enumerate(urls)]
    vectors = [
        (n, [rng.choice([-0.5, 0, 0.25, 1]) for _ in range(4)], None)
        for n in range(-60, 120)
    ]
    vectors += [
        (150, None, 1),
        (200, [1, None], 1),
        (250, [float("nan")], 1),
        (300, [float("inf")], 1),
        (350, [], 1),
    ]
    vectors += [
        (None, [9, 9, 9, 9], 1),
        (400, [3], 1),
        (400, [3], 1),
        (400, [-2, 1], 1),
        (401, [2, 2, 2, 2, 2], 1),
    ]
    return dict(
        documents=docs,
        pages=[
            *pages,
            pages[8],
            pages[8],
            (None, urls[5], "<p>"),
            (None, None, None),
            (None, None, None),
        ],
        embeddings=vectors,
        benchmark=[
            (10, passage),
            (9, passage),
            (9, passage),
            (None, "Two, words!"),
            (3, None),
            (4, "?!"),
            (5, "ONE"),
        ],
        labels=[
            (1, 1, 1),
            (1, None, 0),
            (2, 0, None),
            (None, 1, 1),
            (3, 1, 0),
            (3, 1, 0),
            (999, 1, 1),
            (4, 1, 7),
        ],
    )


def read_records(corpus_dir, table="documents"):
    return pq.read_table(Path(corpus_dir) / f"{table}.parquet").to_pylist()


def run_statement(corpus_dir, statement):
    """Run a SQL statement against the corpus tables in DuckDB and return the column names and rows."""
    with duckdb.connect() as connection:
        for table, columns in TABLE_SCHEMAS.items():
            connection.execute(
                f"CREATE VIEW {table} AS SELECT {', '.join(columns)} FROM '{corpus_dir}/{table}.parquet'"
            )
        result = connection.sql(statement)
        return result.columns, result.fetchall()


def partition_sizes(df):
    return [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]
