import random

import pyarrow as pa
from tokenizers import Tokenizer, models, pre_tokenizers

from tillcast.llm import tokens
from tillcast.llm.ragged import Ragged
from tillcast.llm.tokens import WordEncoder

FRAGMENTS = (
    *" " * 8,
    *"\n\n\t\r\x00\x1c\x85\xa0 　́.,;:!?'-<|>0189",
    *("the", "Word", "é", "ß", "ΟΔΟΣ", "İ", "日本", "🙂", "'s", "'ll", "<|endoftext|>"),
)


def encode(encoder, texts):
    ids = encoder.encode(Ragged.of_column(pa.array(texts, pa.string())))
    return [row.tolist() for row in ids.rows()]


def test_word_encoder_matches_reference_tokenizer(any_tokenizer, monkeypatch):
    monkeypatch.setattr(tokens, "MEMORY_BYTES", 200_000)
    tokenizer = Tokenizer.from_file(any_tokenizer)
    encoder = WordEncoder(tokenizer)
    assert encoder.cuts_words
    rng = random.Random(1)
    for n_texts in (0, 1, *[500] * 12):
        texts = [
            "".join(rng.choices(FRAGMENTS, k=rng.randrange(30))) for _ in range(n_texts)
        ]
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert encode(encoder, texts) == expected


def test_unsupported_pre_tokenizer_falls_back_to_full_text_encoding():
    tokenizer = Tokenizer(
        models.WordLevel({"?": 0, "end.": 1, "end": 2}, unk_token="?")
    )
    tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    assert encode(WordEncoder(tokenizer), ["end. end", "", "other"]) == [
        [1, 2],
        [],
        [0],
    ]
