"""The encoder's ids against those of the tokenizers library, text by text."""

import json
import random

import numpy as np
import pytest

from duowiki.llm.tokens import Encoder
from tests.llm.conftest import TEXTS, tokenizer


def test_other_split_rules(tmp_path):
    """Tokenizers that split otherwise still give the library's ids."""
    with open(tokenizer("byte_bpe_50k.json"), encoding="utf-8") as file:
        plain = json.load(file)
    digits = {"type": "Digits", "individual_digits": True}
    for i, first in enumerate([digits, {"type": "Punctuation", "behavior": "Isolated"}]):
        path = tmp_path / f"{i}.json"
        path.write_text(json.dumps({**plain, "pre_tokenizer": {"type": "Sequence", "pretokenizers": [first, plain["pre_tokenizer"]]}}))
        encoder = Encoder(str(path))
        text = "In 1987, he'd  paid $12,345.67 -- wasn't it?!\n\n"
        assert not encoder.by_pieces
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_ids_are_those_of_the_library(name):
    """Made-up texts of characters where split rules are easy to get wrong."""
    draw = random.Random(3)
    mixed = "ab1'sSt .-\n\t é中 İÅñßŉǅƏƮȺȾ×÷º\xad—“\x0b\x7f\x85 ́"
    texts = [t for t in TEXTS if t] + ["".join(draw.choices(mixed, k=draw.randint(1, 40))) for _ in range(4000)]
    encoder = Encoder(tokenizer(name), memo_pieces=2000)
    assert encoder.by_pieces
    for text in texts:
        ids = encoder.tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == ids, repr(text)
