"""Synthetic test documents and pure-Python reference implementations of several operators."""

import random
import re
from collections import Counter
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu an el is or un".split()

# Synthetic texts that exercise edge cases.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c",
    "word",
    "  leading and trailing  ",
    "no\u00a0break\u2003spaces\x1cand\x85controls\x00too",
    "İSTANBUL Kelvin ÉCOLE école e\u0301cole",
    "emoji 🎬🎬 漢字かな交じり文 ▁marker▁▁ <s> <unk> <|endoftext|>",
    "x" * 70_000,
]


def generate_text(seed: int, num_words: int) -> str:
    """Generate synthetic sentences. Texts with the same seed share a prefix."""
    rng = random.Random(seed)

    def generate_word() -> str:
        return "".join(rng.choices(_SYLLABLES, k=rng.choice([1, 1, 2, 2, 3])))

    return "".join(
        generate_word() + rng.choices([" ", ". ", ".\n"], [20, 2, 1])[0]
        for _ in range(num_words)
    )


def replace_words(text: str, seed: int, num_edits: int) -> str:
    """Replace `num_edits` randomly chosen words in the text."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def make_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    row_type = pa.struct(to_arrow_schema(StructType.fromDDL(schema)))
    return spark.createDataFrame(
        pa.Table.from_struct_array(pa.array(list(rows), row_type))
    )


def make_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a DataFrame of documents with sequential IDs starting at 0."""
    return make_df(spark, enumerate(texts), "doc_id long, text string")


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def connected_components(
    ids: Iterable[int], edges: list[tuple[int, int]]
) -> dict[int, tuple[int, int]]:
    """Map each node ID to its degree and the smallest ID in its connected component."""
    roots = {id_: id_ for id_ in ids}
    degrees = Counter(id_ for edge in edges for id_ in edge)
    while any(roots[a] != roots[b] for a, b in edges):
        for a, b in edges:
            roots[a] = roots[b] = min(roots[a], roots[b])
    return {id_: (degrees[id_], root) for id_, root in roots.items()}


def uses_python_workers(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return bool(re.search("Python|Pandas|Arrow|ExistingRDD", plan))
