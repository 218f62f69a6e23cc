"""Token ids of a tokenizer that tells cases apart."""

import pyarrow as pa
from tokenizers import Tokenizer, models, pre_tokenizers

from crease.llm import token_files


def test_cased_words_keep_their_own_ids():
    library = Tokenizer(models.WordLevel({"The": 0, "the": 1, "cat": 2, "?": 3}, unk_token="?"))
    library.pre_tokenizer = pre_tokenizers.Whitespace()
    texts = ["The cat", "the cat", "the The Cat"]
    found = token_files.text_encoder(library.to_str()).ids(pa.array(texts))
    assert [ids.tolist() for ids in found] == [library.encode(text).ids for text in texts]
