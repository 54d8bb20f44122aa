"""From raw documents to training tokens, one stored stage at a time.

Each stage takes the session, the documents that the stage before it kept and the folder of
the tables. All but the last return documents with their columns unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.llm.bpe import encode_texts, read_tokenizer
from keyflow.llm.decontamination import without_leaks
from keyflow.llm.pii import sanitise
from keyflow.llm.quality import good_texts, known_faults
from keyflow.llm.simhash import one_of_each
from keyflow.llm.storage import stored
from keyflow.session import read_table


def keep_good(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop junk and abusive texts."""
    return good_texts(docs, known_faults(read_table(spark, base_dir, "labels")))


def keep_one_copy(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one text of each group of near copies."""
    return one_of_each(docs, shingle=4, max_bits=4)


def drop_leaks(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop texts that hold benchmark passages."""
    return without_leaks(docs, read_table(spark, base_dir, "benchmark"))


def hide_personal_data(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Replace personal data by its kind."""
    return sanitise(docs)


def to_tokens(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Token ids of every text, their number, and the text that they decode to."""
    encoded = encode_texts(docs, read_tokenizer(spark))
    return encoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids", "text")


STAGES = [
    ("keep good texts", keep_good),
    ("keep one near copy", keep_one_copy),
    ("drop benchmark leaks", drop_leaks),
    ("hide personal data", hide_personal_data),
    ("encode as tokens", to_tokens),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``. Each result is written to the shared
    folder and read again, so a failure repeats one stage at most."""
    docs = read_table(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, base_dir), name.replace(" ", "-"))
    return docs
