"""Token ids of many texts at once, for code inside tasks."""

import json
import re
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from latentframe.llm.arrays import lengths_to_offsets, expand_ranges
from latentframe.llm.texts import (
    Texts,
    to_binary_array,
    chunks,
    flatten,
    dictionary_encode_incremental,
)

REMEMBERED_BYTES = 16 * 1024 * 1024
ENCODE_CHUNK_BYTES = 8 * 1024

# Kinds of characters: a test, and the last code point to try it on.
WHITE_SPACE = (str.isspace, 0x3000)
LATIN_LETTERS = (str.isalpha, 0x24F)


class Encoder:
    """Gives exactly the ids of a `tokenizers` definition, without special ids around a text.

    In byte-level BPE no token reaches from a word into the white space or the full stop after it.
    For such a tokenizer, texts are cut there and each distinct piece is encoded only once.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._token_bytes = _token_bytes(json.loads(definition))
        self._forget()

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, and where each text's begin. A null text has none."""
        if self._token_bytes is None:
            ids = [self._ids_of(text or "") for text in texts.to_pylist()]
            return np.concatenate(ids), lengths_to_offsets([len(each) for each in ids])

        data, offsets = flatten(texts)
        is_cut = _is_safe_split_point(data)
        is_cut[offsets] = True
        cuts = np.flatnonzero(is_cut)
        pieces = to_binary_array(data, cuts).dictionary_encode()
        places = self._places(pieces.dictionary)
        piece = pieces.indices.to_numpy()
        starts = self._offsets[places]
        ends = self._offsets[places + 1]
        counts = (ends - starts)[piece]
        ids = self._ids[expand_ranges(starts[piece], counts)]
        return ids, lengths_to_offsets(counts)[np.searchsorted(cuts, offsets)]

    def _forget(self) -> None:
        self._pieces = pa.array([], pa.large_binary())
        self._ids, self._offsets = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def _places(self, pieces: pa.Array) -> np.ndarray:
        """Where distinct pieces are remembered, after encoding those that are new.

        New pieces are strung together wherever their joint is a safe cut, which saves calls.
        """
        if self._pieces.nbytes > REMEMBERED_BYTES:
            self._forget()
        places, new = dictionary_encode_incremental(pieces, self._pieces)
        data, offsets = flatten(new)
        runs = to_binary_array(
            data, offsets[~_is_safe_split_point(data)[offsets]]
        ).cast(pa.large_string())
        ids = [
            self._ids_of(runs[part].to_pylist())
            for part in chunks(runs, ENCODE_CHUNK_BYTES)
        ]
        ids = np.concatenate([self._ids[:0], *ids])
        ends = np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets[1:])
        self._offsets = np.append(self._offsets, len(self._ids) + ends)
        self._pieces, self._ids = pa.concat_arrays([self._pieces, new]), np.append(
            self._ids, ids
        )
        return places

    def _ids_of(self, text: str | list[str]) -> np.ndarray:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text], is_pretokenized=isinstance(text, list), add_special_tokens=False
        )
        return np.array(encoding.ids, np.uint32)


def _token_bytes(definition: dict) -> np.ndarray | None:
    """The bytes that each id stands for, or None unless this is plain byte-level BPE."""
    model = definition["model"]
    added = definition["added_tokens"]
    splitter = definition["pre_tokenizer"] or {}
    altering = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    if (
        definition["normalizer"]
        or (splitter.get("type"), model.get("type")) != ("ByteLevel", "BPE")
        or (splitter["add_prefix_space"] or not splitter.get("use_regex", True))
        or any(model.get(option) for option in altering)
        or sum(len(token) == 1 for token in model["vocab"]) < 256
        or any(
            each["lstrip"] or each["rstrip"] or each["single_word"] for each in added
        )
        or any(re.search(r"[\s.,]", each["content"]) for each in added)
    ):
        return None
    sizes = {number: len(token) for token, number in model["vocab"].items()}
    sizes |= {each["id"]: len(each["content"].encode()) for each in added}
    return np.bincount(list(sizes), list(sizes.values())).astype(np.int64)


def _is_safe_split_point(data: np.ndarray) -> np.ndarray:
    """True before a space or line feed after non-space, and a stop or comma after a letter."""
    is_space = (data == ord(" ")) | (data == ord("\n"))
    places = (
        np.flatnonzero((is_space | (data == ord(".")) | (data == ord(",")))[2:]) + 2
    )
    before = data[places - 2].astype(np.int32) << 8 | data[places - 1]
    after_space, after_letter = (
        _build_byte_suffix_table(*kind)[before] for kind in (WHITE_SPACE, LATIN_LETTERS)
    )
    is_cut = np.zeros(len(data) + 1, bool)
    is_cut[places] = np.where(is_space[places], ~after_space, after_letter)
    return is_cut


def _build_byte_suffix_table(
    is_member: Callable[[str], bool], last_code_point: int
) -> np.ndarray:
    """For each pair of bytes, whether UTF-8 text that ends in a certain character may end so."""
    endings = np.zeros((256, 256), bool)
    for character in filter(is_member, map(chr, range(last_code_point + 1))):
        *before, last = character.encode()
        endings[before[-1] if before else slice(None), last] = True
    return endings.ravel()
