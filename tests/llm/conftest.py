import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from holdfast.llm.piece_model import read_piece_model
from tests.llm.support import prose


@pytest.fixture(scope="session")
def piece_model():
    return read_piece_model()


@pytest.fixture(scope="session")
def odd_corpus_dir(tmp_path_factory):
    """Write null, blank and duplicate documents, and null, short and duplicate benchmark items."""
    passage = prose(1, 12)
    texts = [
        None,
        "",
        " \n",
        passage,
        f" {passage}",
        passage.upper(),
        "É, é; A-b a b",
        "ab",
        "a b",
    ]
    items = [
        (1, passage),
        (1, passage),
        (10, passage),
        (2, "a b"),
        (3, "É"),
        (4, None),
        (5, "?"),
    ]
    folder = tmp_path_factory.mktemp("odd corpus")
    documents = pa.table({"doc_id": range(len(texts)), "text": texts})
    pq.write_table(documents, folder / "documents.parquet")
    benchmark = pa.table(list(zip(*items, strict=True)), ["item_id", "text"])
    pq.write_table(benchmark, folder / "benchmark.parquet")
    return str(folder)
