import pytest
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_text,
    read_stored_rows,
    write_documents,
)
from tidings.llm.common import resolve_tokenizer_path
from tidings.llm.plans import WORD_TOKENIZER


@pytest.fixture(scope="session")
def corpus_dir(data_root, tmp_path_factory):
    """Write the smallest sample corpus plus edge-case texts, an exact duplicate and a very long text."""
    rows = [
        (row["doc_id"], row["text"], row["lang"])
        for row in read_stored_rows(data_root / "sf0.001")
    ]
    extra_texts = [*EDGE_CASE_TEXTS, rows[0][1], generate_text(0, 30_000)]
    rows += [(10_000 + i, text, None) for i, text in enumerate(extra_texts)]
    return write_documents(tmp_path_factory.mktemp("corpus"), rows[::-1])


@pytest.fixture(scope="session")
def texts(corpus_dir):
    """Map each ``doc_id`` in ``corpus_dir`` to its text, in ascending id order. Nulls become empty strings."""
    return dict(
        sorted(
            (row["doc_id"], row["text"] or "") for row in read_stored_rows(corpus_dir)
        )
    )


@pytest.fixture(scope="session")
def word_ids(texts):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(WORD_TOKENIZER))
    return {
        doc_id: tokenizer.encode(text, add_special_tokens=False).ids
        for doc_id, text in texts.items()
    }
