"""Five-stage pipeline from raw documents to token ids. Each stage reads the previous one's output.

A stage takes ``(spark, docs, sf_dir)``. All stages but the last preserve the input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.llm.decontamination import drop_contaminated_documents, find_contamination
from holdfast.llm.documents import pack_documents, unpack_documents
from holdfast.llm.language_id import identify_languages, train_language_model
from holdfast.llm.line_dedup import drop_boilerplate_lines
from holdfast.llm.piece_model import read_piece_model
from holdfast.llm.plans import read_table
from holdfast.llm.simhash import drop_near_duplicates
from holdfast.llm.tokenization import encode_documents
from holdfast.runtime.scratch import materialize


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, contains no letters or has an ambiguous language.

    The language model is trained on documents with a ``lang`` label. If there are none, language
    identification is skipped and every document containing a letter is retained.
    """
    model = train_language_model(docs)
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    identified = identify_languages(pack_documents(docs, text=F.col("text")), model)
    return unpack_documents(identified.filter(~F.col("ambiguous")))


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines, drop boilerplate-only documents and recompute ``n_chars``."""
    text = F.col("text")
    cleaned = drop_boilerplate_lines(
        pack_documents(docs, doc_id=F.col("doc_id"), text=text)
    )
    filtered = cleaned.filter((F.col("n_lines_dropped") == 0) | text.rlike(r"\S"))
    return unpack_documents(
        filtered, {"text": text, "n_chars": F.length(text).cast("long")}
    )


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the row with the smallest id in each cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the benchmark table in ``sf_dir``."""
    return drop_contaminated_documents(
        docs, find_contamination(docs, read_table(spark, sf_dir, "benchmark"))
    )


def tokenization(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as SentencePiece ids and flag whether they decode to the same text."""
    encoded = encode_documents(docs, read_piece_model())
    return encoded.select("doc_id", "lang", "source", "ids", "n_tokens", "round_trip")


STAGES = [
    ("language_id", language_id),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("tokenization", tokenization),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on the documents in ``sf_dir``, materializing each to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
