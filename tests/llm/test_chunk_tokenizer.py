"""Token ids come from distinct chunks of text, each encoded once."""

import os

import pyarrow as pa

from clickpath.llm.packing import ChunkTokenizer
from clickpath.llm.textblocks import text_blocks


class IdsOnly:
    """A tokenizer that gives ids but no places in the text, and counts the texts it is asked for."""

    def __init__(self, tokenizer):
        self.tokenizer, self.asked = tokenizer, 0

    def encode_batch_fast(self, texts, **options):
        self.asked += len(texts)
        return self.tokenizer.encode_batch_fast(texts, **options)


def test_chunks_are_encoded_once_and_without_their_places():
    made_up = ["one two  three\n four", "", " two Ġ é x one", "two two two", " ", " ".join(f"w{i}" for i in range(1200))]
    chunks = ChunkTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    whole, chunks.tokenizer = chunks.tokenizer, IdsOnly(chunks.tokenizer)
    expected = [whole.encode(text, add_special_tokens=False).ids for text in made_up]
    for texts, ids in ((made_up[:3], expected[:3]), (made_up, expected)):
        found = [run.tolist() for block in text_blocks(pa.array(texts)) for run in chunks.encode(block)]
        assert found == ids
    asked = chunks.tokenizer.asked
    assert [run.tolist() for block in text_blocks(pa.array(made_up)) for run in chunks.encode(block)] == expected
    assert chunks.tokenizer.asked == asked
