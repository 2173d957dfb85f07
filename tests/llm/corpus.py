"""Small test corpora and related helpers. All text is synthetic."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
# Language code -> (stop words, syllables used to generate all other words).
LANGUAGES = {
    "en": ("the of and to in is", "th er on an re he ing ly ed st wh ou"),
    "de": ("der die und ist von mit", "sch ein en er ung keit ä ü ver ge lich pf"),
    "nl": ("de het een van en is", "sch ij en er ing heid aa oe ver ge lijk ui"),
    "fr": ("le la de et les un", "eau é è ou ai ment que tion elle oi ç eux"),
    "es": ("el la de y los en", "ción ñ os as ado mente que ll rr ue í ez"),
}
CONFLICTING_COLUMN_NAMES = """key _key _found _record _place _key_hash _plan _draw _mix _runs _blocked node
    root first count size data start pos col shard cluster weight row_id tokens at""".split()


def generate_text(seed: int, num_words: int = 120, lang: str = "en") -> str:
    rng, (stop_words, syllables) = random.Random(seed), map(str.split, LANGUAGES[lang])

    def generate_word() -> str:
        synthetic_word = "".join(rng.choices(syllables, k=rng.randint(2, 4)))
        return rng.choice(stop_words) if rng.random() < 0.35 else synthetic_word

    sentences = (
        " ".join(generate_word() for _ in range(min(10, num_words - start)))
        for start in range(0, num_words, 10)
    )
    return "".join(
        f"{sentence.capitalize()}.{rng.choice('   \n')}" for sentence in sentences
    ).strip()


def generate_edge_case_rows() -> list[dict]:
    """Return rows with nulls in every column, empty and very long texts, duplicates and a reused ID."""
    texts = [None, "", " \t\n\v\f\r", "one", "É é \x1c𝔘\x00  x", "12 34 !", "a" * 9000]
    texts += [generate_text(1, 30_000), generate_text(2), generate_text(2), "ab " * 400]
    rows = [
        {"doc_id": n, "text": text, "lang": "en", "source": "web"}
        for n, text in enumerate(texts)
    ]
    duplicate_row = {
        "doc_id": 20,
        "text": generate_text(3),
        "lang": "en",
        "source": "books",
    }
    return [
        *rows,
        *[duplicate_row] * 3,
        duplicate_row | {"text": generate_text(4)},
        {"text": generate_text(5), "lang": "en"},
        {"doc_id": -7, "text": generate_text(6), "source": ""},
        {},
    ]


def to_arrow_table(rows: list[dict | str | None]) -> pa.Table:
    """Build an Arrow table with ``DOCUMENT_SCHEMA``. Plain texts use their list index as ``doc_id``."""
    rows = [
        r if isinstance(r, dict) else {"doc_id": n, "text": r}
        for n, r in enumerate(rows)
    ]
    return pa.Table.from_pylist(rows, DOCUMENT_SCHEMA)


def create_documents_df(
    spark: SparkSession, rows: list[dict | str | None]
) -> DataFrame:
    return spark.createDataFrame(to_arrow_table(rows)).repartition(3)


def with_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    return df.withColumns(
        {
            name: lit("own")
            for name in (*CONFLICTING_COLUMN_NAMES, "a.b", *extra_columns)
        }
    )


def preserves_conflicting_columns(rows: list[dict]) -> bool:
    return all(row[name] == "own" for row in rows for name in CONFLICTING_COLUMN_NAMES)


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def read_rows(data_dir: str, table: str = "documents") -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def is_jvm_only_plan(df: DataFrame) -> bool:
    """Return whether the physical plan avoids running Python on the executors."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return not any(marker in plan for marker in ("Python", "Pandas", "Arrow"))
