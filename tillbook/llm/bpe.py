"""Byte-pair encoding and decoding of whole texts, as column functions that need no shuffle.

The merges in a ``tokenizers`` file are compiled once into a ``MergeAutomaton``, whose size depends only on the
vocabulary. Each task pre-tokenizes texts into words, deduplicates them and batch-encodes them with the automaton.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillbook.llm.batches import build_list_array, iter_batch_slices, make_text_udf
from tillbook.llm.merge_automaton import MergeAutomaton, compile_merges

# Preprocessing for vocabularies with an end-of-word suffix: lowercase, then split into words without whitespace.
_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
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

# Fast path: most chunks are one word plus punctuation. These letters behave the same in all
# Unicode versions and are unaffected by NFC composition.
_SIMPLE_WORD_PATTERN = "^(?P<letters>[A-Za-zÀ-ÖØ-öø-ÿ]*)(?P<marks>[.,;:!?]*)$"
_TOKEN_IDS_TYPE = pa.list_(pa.int32())
_BATCH_BYTES = 1 << 21


@dataclass(frozen=True)
class Vocabulary:
    """A byte-level BPE vocabulary with an end-of-word suffix, serializable for use on executors."""

    automaton: MergeAutomaton
    labels: list[str]
    specials: dict[str, int]
    word_end: str
    splitter: str
    """The tokenizer JSON without its vocabulary, used for normalization and pre-tokenization."""

    @classmethod
    def load(cls, path: str) -> Vocabulary:
        """Compile a ``tokenizers`` JSON file, needed only on the driver. Unsupported tokenizers raise ValueError."""
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        _validate_tokenizer_spec(spec)
        model = spec["model"]
        vocab = model["vocab"]
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        automaton = compile_merges(
            len(vocab),
            [(vocab[left], vocab[right], vocab[left + right]) for left, right in pairs],
        )
        special_tokens = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        id_to_token = {
            token_id: token for token, token_id in (vocab | special_tokens).items()
        }
        splitter_json = json.dumps(
            spec | {"added_tokens": [], "model": model | {"vocab": {}, "merges": []}}
        )
        tokens = [id_to_token[token_id] for token_id in range(len(id_to_token))]
        return cls(
            automaton,
            tokens,
            special_tokens,
            model["end_of_word_suffix"],
            splitter_json,
        )


def encode(text: Column | str, vocabulary: Vocabulary) -> Column:
    """Encode text of any length into token IDs, matching ``tokenizers`` with ``add_special_tokens=False``.

    Null, empty or blank text produces an empty array. Special tokens in the text are encoded as their IDs.
    """
    return make_text_udf(
        lambda: _Encoder(vocabulary).encode_texts, "array<int>", _BATCH_BYTES
    )(text)


def decode(token_ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode ``token_ids`` into space-separated token strings, including special tokens.

    Null and unknown IDs are skipped, and a null or empty array produces an empty string.
    """
    tokens = pa.array(vocabulary.labels)

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for id_lists in batches:
            for row_slice in iter_batch_slices(id_lists):
                yield _decode_token_ids(id_lists[row_slice], tokens)

    return F.arrow_udf(decode_batches, "string")(token_ids)


def _decode_token_ids(id_lists: pa.ListArray, tokens: pa.Array) -> pa.Array:
    token_ids = id_lists.flatten().fill_null(-1).to_numpy()
    row_indices = np.repeat(
        np.arange(len(id_lists)), id_lists.value_lengths().fill_null(0).to_numpy()
    )
    in_vocab = (token_ids >= 0) & (token_ids < len(tokens))
    return pc.binary_join(
        build_list_array(
            tokens.take(token_ids[in_vocab]),
            np.bincount(row_indices[in_vocab], minlength=len(id_lists)),
        ),
        " ",
    )


class _Encoder:
    """Per-task encoder. Splits texts into chunks on ASCII whitespace, then pre-tokenizes the chunks into words."""

    def __init__(self, vocabulary: Vocabulary):
        token_to_id = {
            token: token_id for token_id, token in enumerate(vocabulary.labels)
        }
        self._automaton = vocabulary.automaton
        self._specials = vocabulary.specials
        self._inner = np.array([token_to_id[char] for char in _bytes_to_unicode()])
        self._final = np.array(
            [token_to_id[char + vocabulary.word_end] for char in _bytes_to_unicode()]
        )
        special_token_pattern = "|".join(
            map(re.escape, sorted(self._specials, key=len, reverse=True))
        )
        self._around_specials = re.compile(f"({special_token_pattern or '(?!)'})").split
        tokenizer = Tokenizer.from_str(vocabulary.splitter)
        self._normalize = tokenizer.normalizer.normalize_str
        self._split = tokenizer.pre_tokenizer[0].pre_tokenize_str

    def encode_texts(self, texts: list[str]) -> pa.ListArray:
        return _encode_piece_lists(
            pc.ascii_split_whitespace(pa.array(texts, pa.string())), self._encode_runs
        )

    def _encode_runs(self, chunks: pa.Array) -> pa.ListArray:
        letters, punctuation = pc.extract_regex(chunks, _SIMPLE_WORD_PATTERN).flatten()
        fast_path_words = pc.binary_join_element_wise(
            pc.utf8_lower(letters), punctuation, " "
        )
        unmatched_chunks = chunks.filter(fast_path_words.is_null()).to_pylist()
        fallback_words = pa.array(
            [" ".join(self._words(chunk)) for chunk in unmatched_chunks], pa.string()
        )
        words = pc.split_pattern(
            pc.replace_with_mask(
                fast_path_words, fast_path_words.is_null(), fallback_words
            ),
            " ",
        )
        return _encode_piece_lists(words, self._encode_words)

    def _words(self, chunk: str) -> Iterator[str]:
        for part in self._around_specials(chunk):
            yield from (
                [part]
                if part in self._specials
                else (word for word, _ in self._split(self._normalize(part)))
            )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        offsets = np.concatenate([[0], np.cumsum(pc.binary_length(words).to_numpy())])
        word_bytes = np.frombuffer(
            pc.binary_join(build_list_array(words, [len(words)]), "")[0].as_buffer(),
            np.uint8,
        )
        symbols = self._inner[word_bytes]
        last_byte_indices = offsets[offsets > 0] - 1
        symbols[last_byte_indices] = self._final[word_bytes[last_byte_indices]]
        id_lists = build_list_array(*self._automaton.encode(symbols, offsets)).cast(
            _TOKEN_IDS_TYPE
        )
        special_indices = pc.index_in(
            words, pa.array(list(self._specials), pa.string())
        )
        return pc.coalesce(
            pa.array(zip(self._specials.values()), _TOKEN_IDS_TYPE).take(
                special_indices
            ),
            id_lists,
        )


def _encode_piece_lists(
    pieces: pa.ListArray, encode_pieces: Callable[[pa.Array], pa.ListArray]
) -> pa.ListArray:
    """Return the concatenated token IDs for each list of pieces, encoding each distinct piece only once."""
    dict_array = pieces.flatten().dictionary_encode()
    id_lists = encode_pieces(dict_array.dictionary).take(dict_array.indices)
    return pa.ListArray.from_arrays(
        id_lists.offsets.take(pieces.offsets), id_lists.values
    )


def _bytes_to_unicode() -> list[str]:
    """Map each byte to a character: itself if printable and not a space, otherwise the next one from U+0100."""
    placeholder_chars = map(chr, range(256, 512))
    return [
        chr(byte) if chr(byte).isprintable() and byte != 32 else next(placeholder_chars)
        for byte in range(256)
    ]


def _validate_tokenizer_spec(spec: dict) -> None:
    model = spec["model"]
    unsupported_token_options = ("single_word", "lstrip", "rstrip", "normalized")
    if (
        not model.get("end_of_word_suffix")
        or any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
        )
        or any(
            token[option]
            for token in spec["added_tokens"]
            for option in unsupported_token_options
        )
        or not all(
            re.fullmatch(r"<\S*[A-Za-z]\S*>", token["content"])
            for token in spec["added_tokens"]
        )
        or (spec["normalizer"] or {}).get("normalizers") != _NORMALIZERS
        or (spec["pre_tokenizer"] or {}).get("pretokenizers") != _PRE_TOKENIZERS
        or spec["decoder"]
    ):
        raise ValueError(
            "Only lower-casing, byte-level BPE vocabularies with word ends are supported"
        )
