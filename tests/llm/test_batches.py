"""Workers see long texts in small batches."""

import pyarrow as pa

from quarry.llm import bpe
from quarry.llm.batches import ROWS, small_batches


def test_small_batches_keep_all_rows_in_order():
    parts = [pa.RecordBatch.from_pydict({"id": list(ids)}) for ids in (range(1201), [], range(1201, 1205))]
    cut = list(small_batches(iter(parts)))
    assert max(len(b) for b in cut) == ROWS
    assert [i for b in cut for i in b["id"].to_pylist()] == list(range(1205))


def test_encoding_holds_few_texts_at_once():
    held = []

    class Encoder(bpe.WordEncoder):
        def encode_batch(self, texts):
            held.append(len(texts))
            return super().encode_batch(texts)

    texts = pa.array([f"text number {i}" for i in range(1201)] + [None])
    found = pa.concat_arrays(list(bpe.encode_arrays(Encoder(bpe.read_vocabulary()), iter([texts, texts[:0]]))))
    assert max(held) <= ROWS and len(found) == len(texts)
    assert found[-1].as_py()["ids"] == [] and found[0].as_py() != found[1].as_py()
