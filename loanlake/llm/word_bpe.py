"""Tokenizer file loading and per-character transition rules for a word-level BPE tokenizer.

A *state* summarizes the text read so far. Its first character is the type of the current word,
and the rest is the suffix of that word whose tokens still depend on later input.
"""

import json
import os
import re
import unicodedata
from functools import lru_cache
from itertools import accumulate, pairwise
from pathlib import Path

from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer, normalizers

DEFAULT_TOKENIZER = "word_bpe_49k.json"
MAX_TOKENIZER_BYTES = 64 << 20

# The preprocessing steps these rules implement, as they appear in a tokenizer file.
CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")
WORD_PATTERN = "|".join([*CONTRACTIONS, r"[\p{L}]+", r"[\p{N}]", r"[^\s\p{L}\p{N}]+"])
NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]

START = " "
_LETTERS = "L"
_SYMBOLS = "S"
_DIGIT = "D"
_CONTRACTION = "C"
# Surrogates never occur in valid text, so they are safe placeholders for special tokens.
_FIRST_SURROGATE = 0xD800


def broadcast_tokenizer(spark: SparkSession, path: str | None) -> Broadcast:
    """Broadcast a tokenizer file's content so executors don't need access to the file.

    If no path is given, use the default tokenizer in the ``TOKENIZER_DIR`` directory.
    """
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    if file.stat().st_size > MAX_TOKENIZER_BYTES:
        raise ValueError(f"{file} is too large to be a tokenizer")
    return spark.sparkContext.broadcast(file.read_text(encoding="utf-8"))


def is_word_bpe(definition: str) -> bool:
    """Return True if :class:`WordBpe` supports the given tokenizer definition."""
    config = json.loads(definition)
    model = config["model"]
    token_options = ("single_word", "normalized")
    model_options = ("dropout", "continuing_subword_prefix", "ignore_merges")
    return (
        (config["normalizer"] or {}).get("normalizers") == NORMALIZERS
        and (config["pre_tokenizer"] or {}).get("pretokenizers") == PRE_TOKENIZERS
        and bool(model.get("end_of_word_suffix"))
        and not any(model.get(option) for option in model_options)
        and not any(
            token[option]
            for token in config["added_tokens"]
            for option in token_options
        )
    )


class WordBpe:
    """Transition rules for one tokenizer. The output matches the ``tokenizers`` library."""

    def __init__(self, definition: str) -> None:
        config = json.loads(definition)
        model = config["model"]
        empty_vocab_config = config | {"model": model | {"vocab": {}, "merges": []}}
        tokenizer = Tokenizer.from_str(
            json.dumps(empty_vocab_config | {"added_tokens": []})
        )
        self._normalizer = tokenizer.normalizer
        self._pre_tokenizer = tokenizer.pre_tokenizer
        self._word_end = model["end_of_word_suffix"]
        merges = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        self._ranks = {tuple(pair): rank for rank, pair in enumerate(merges)}
        vocab_tokens = (token.replace(self._word_end, " ") for token in model["vocab"])
        self._token_starts = {
            token[:length] for token in vocab_tokens for length in range(len(token))
        }

        special_tokens = sorted(
            config["added_tokens"], key=lambda token: -len(token["content"])
        )
        by_placeholder = {
            chr(code): token
            for code, token in enumerate(special_tokens, _FIRST_SURROGATE)
        }
        self._marks = {
            token["content"]: placeholder
            for placeholder, token in by_placeholder.items()
        }
        self._special = re.compile(
            f"({'|'.join(map(re.escape, self._marks)) or '(?!)'})"
        )
        self._special_ids = {
            placeholder: token["id"] for placeholder, token in by_placeholder.items()
        }
        self._ids = model["vocab"]
        self._cuts = lru_cache(1 << 16)(self._find_cuts)
        self._lowered = lru_cache(1 << 16)(self._classify)

    def prepare(self, text: str) -> str:
        """NFC-normalize a text and replace each special token with a one-character placeholder."""
        parts = self._special.split(text)
        return "".join(self._marks.get(part) or _normalize_nfc(part) for part in parts)

    def step(self, state: str, character: str) -> tuple[str, list[int]]:
        """Consume one character of prepared text. Return the next state and finalized token ids."""
        if character in self._special_ids:
            return START, [*self.step(state, " ")[1], self._special_ids[character]]
        word_type, word, token_ids = state[0], state[1:], []
        for char_type, encoded in self._lowered(character):
            if word_type == _CONTRACTION:
                if encoded and any(
                    contraction.startswith(word + encoded)
                    for contraction in CONTRACTIONS
                ):
                    word += encoded
                    if word in CONTRACTIONS:
                        token_ids += self._finish(word)
                        word_type, word = START, ""
                    continue
                if word == "'":
                    word_type = _SYMBOLS
                else:
                    token_ids += self._finish("'")
                    word_type, word = _LETTERS, word[1:]
            if char_type != word_type or word_type == _DIGIT:
                token_ids += self._finish(word)
                word_type, word = _CONTRACTION if encoded == "'" else char_type, ""
            word += encoded
        stable_length = 0 if word_type == _CONTRACTION else self._settled_length(word)
        token_ids += map(self._ids.get, self._merge([*word[:stable_length]]))
        return word_type + word[stable_length:], token_ids

    def _settled_length(self, word: str) -> int:
        """Return the length of the word prefix whose tokens cannot change with further input.

        A token that extends past the input so far must start where the remaining suffix is a token
        prefix. BPE tokenizes the two sides of a token boundary independently, so a boundary shared
        by all of those candidate starts is final.
        """
        starts = (i for i in range(len(word)) if word[i:] in self._token_starts)
        return max(
            set(self._cuts(word)).intersection(*(self._cuts(word[:i]) for i in starts))
        )

    def _find_cuts(self, word: str) -> tuple[int, ...]:
        return 0, *accumulate(map(len, self._merge([*word])))

    def _finish(self, word: str) -> list[int]:
        tokens = self._merge([*word[:-1], word[-1] + self._word_end]) if word else []
        return [self._ids[token] for token in tokens]

    def _merge(self, tokens: list[str]) -> list[str]:
        no_merge_rank = len(self._ranks)
        while len(tokens) > 1:
            ranks = [self._ranks.get(pair, no_merge_rank) for pair in pairwise(tokens)]
            i = ranks.index(min(ranks))
            if ranks[i] == no_merge_rank:
                break
            tokens[i : i + 2] = [tokens[i] + tokens[i + 1]]
        return tokens

    def _classify(self, character: str) -> list[tuple[str, str]]:
        """Lowercase a character and return each resulting character's type and byte-level encoding.

        Delegates to ``tokenizers``, whose Unicode version may differ from Python's.
        """
        pre_tokenize = self._pre_tokenizer.pre_tokenize_str
        sample_chars = {_LETTERS: "a", _SYMBOLS: "!"}
        classified = []
        for normalized in self._normalizer.normalize_str(character):
            encoded = "".join(word for word, _ in pre_tokenize(normalized))
            types = (
                char_type
                for char_type, sample in sample_chars.items()
                if len(pre_tokenize(sample + normalized)) == 1
            )
            classified.append((next(types, _DIGIT) if encoded else START, encoded))
        return classified


def _normalize_nfc(text: str) -> str:
    return (
        text
        if unicodedata.is_normalized("NFC", text)
        else normalizers.NFC().normalize_str(text)
    )
