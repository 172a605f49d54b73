"""Small test corpora. All texts are synthetic."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pitlake.llm.corpus import SCHEMAS
from pitlake.operators.frames import from_records

INSULTS = ("nincompoop", "blockhead", "dunderhead", "numbskull", "halfwit")
# Column names that the operators also use internally.
CONFLICTING_COLUMNS = """text_hash kept score label content rank copies fingerprint leader position line lines
    dropped words n_words spans training template document finding first component""".split()
_SYLLABLES = "ba co di el fa gu hi jo ka lu me no pa ré si tu va wo xi zu".split()


def generate_prose(seed, num_words):
    """Generate sentences of random synthetic words."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    )
    return " ".join(word + "." * (rng.random() < 0.1) for word in words)


def with_word(text, word, seed):
    words = text.split(" ")
    words.insert(random.Random(seed).randrange(len(words)), word)
    return " ".join(words)


BENCHMARK_ITEMS = [
    (10, generate_prose("item", 20)),
    (9, "Quux, frob!"),
    (11, None),
    (12, "..."),
    (9, generate_prose("b", 13)),
]

# Null, empty, blank, very long, irregularly spaced and duplicate texts. IDs are unique and include
# the bigint boundary values.
EDGE_CASE_TEXTS = [
    (0, None),
    (1, ""),
    (2, " \t\r\n\v\f"),
    (3, "one"),
    (4, "ONE"),
    (5, "Été à İstanbul, K ẞ 😀\u00a0 b \u2003 c\0d  it's\n\n <|endoftext|> x "),
    (6, "été à İstanbul, K ẞ 😀\u00a0 b \u2003 c\0d  it's\n\n <|endoftext|> x "),
    (7, generate_prose("long", 6_000) + "\nReleased under the MIT License. quux frob"),
    (8, "again " * 3_000 + "x" * 70_000),
    (
        9,
        "MIT license, mit-LICENSE; GNU General Public License apache license émit license",
    ),
    (-(2**63), generate_prose("copy", 40)),
    (2**63 - 1, generate_prose("copy", 40)),
    (10, "Before. " + BENCHMARK_ITEMS[0][1].upper().replace("É", "é")),
    *(
        (20 + n, f"{generate_prose(n, 8)}\n {'Menu' if n % 2 else 'MENU'}\r\n\nmenu")
        for n in range(10)
    ),
    *((40 + n, f"Rare line\nrare line\n{generate_prose(40 + n, 5)}") for n in range(9)),
]
# EDGE_CASE_TEXTS plus duplicate rows, null IDs and an ID reused for a different text.
EDGE_CASE_ROWS = [
    *EDGE_CASE_TEXTS,
    EDGE_CASE_TEXTS[3],
    EDGE_CASE_TEXTS[9],
    EDGE_CASE_TEXTS[11],
    EDGE_CASE_TEXTS[12],
    EDGE_CASE_TEXTS[-1],
]
EDGE_CASE_ROWS += [
    (None, "one"),
    (None, "no id\nmenu"),
    (None, None),
    (3, "another text"),
]


def documents(spark, records):
    """Build a three-partition documents DataFrame, with extra columns to expose name collisions."""
    df = from_records(spark, records, "doc_id bigint, text string").repartition(3)
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("extra")))


def labels(spark, records):
    return from_records(spark, records, "doc_id bigint, label int")


def write_corpus(corpus_dir, **tables):
    """Write the corpus tables from tuples of their leading columns. Omitted tables are empty."""
    for table, ddl in SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        records = [
            dict(zip(schema.names, row, strict=False)) for row in tables.get(table, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), Path(corpus_dir, f"{table}.parquet")
        )
    return str(corpus_dir)


def stored(corpus_dir, table, *columns):
    records = pq.read_table(
        Path(corpus_dir, f"{table}.parquet"), columns=list(columns)
    ).to_pylist()
    return [tuple(record.values()) for record in records]


def ascii_lower_bytes(text):
    """Encode a text as UTF-8, lowercasing only ASCII letters."""
    return (text or "").encode().lower()
