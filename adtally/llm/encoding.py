"""Encoding batches of texts with a published tokenizer, exactly as its own library would.

A text may be cut only where no token can span the cut and where neither side is read differently
for standing alone. For the usual tokenizers that holds at the end of a word. Which kinds of word
end are safe for a tokenizer is established when it is loaded; if none is, texts stay whole.
"""

import os
from collections.abc import Callable
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from adtally.llm.batches import (
    sizes_to_bounds,
    slice_by_bytes,
    to_list_array,
    to_string_array,
    utf8_bytes,
)
from adtally.llm.words import is_alphanumeric

_BYTES_PER_CALL = 1 << 17
_CACHE_BYTES = 40 << 20

# The characters before which a text might be cut, from the boldest choice to none.
_SPLIT_DELIMITER_SETS = (b" \n,.;", b" \n", b" ", b"")
_EDGE_CASE_TEXT = (
    "It's 12,345.60;  two  spaces \n\n a\tb\nC.\n ' s 'll é ́x. été, a  b "
    "ΟΣ. 中 文 ▁ ▁x ... !! of the U.S.A., i.e.; x;y,z.w\r\n end  "
)


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """The path of a vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@cache
def load_encoder(path: str) -> "Encoder":
    """The encoder for a ``.json`` (tokenizers) or ``.model`` (sentencepiece) file, once a process.

    No begin, end or padding tokens are added and nothing is truncated.
    """
    if path.endswith(".model"):
        processor = SentencePieceProcessor(model_file=path)

        def encode_pieces(texts: list[str]) -> list[list[int]]:
            # The model puts a space before each text, which stands in for the one taken off here.
            return processor.encode(
                [text.removeprefix(" ") for text in texts], num_threads=1
            )

        return Encoder(encode_pieces, _EDGE_CASE_TEXT, space_first=True)

    # A task has one core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    specials = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]

    def encode(texts: list[str]) -> list[list[int]]:
        return [
            each.ids
            for each in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ]

    return Encoder(
        encode, _EDGE_CASE_TEXT + "".join(f"a {each} b{each}. " for each in specials)
    )


class Encoder:
    """Token counts and token ids for Arrow arrays of texts. A null text has no tokens.

    Texts are cut at every safe place, and only words not met lately go through the tokenizer.
    """

    def __init__(
        self,
        encode: Callable[[list[str]], list[list[int]]],
        trial_text: str,
        space_first: bool = False,
    ):
        self._encode = encode
        self._space_first = space_first
        self._memory = self._learn(pa.array([], pa.large_string()))
        trial = pa.array([trial_text])
        results = [
            self._ids(self._cut(trial, marks)[0]).values
            for marks in _SPLIT_DELIMITER_SETS
        ]
        self.cuts_before = _SPLIT_DELIMITER_SETS[results.index(results[-1])]

    def count(self, texts: pa.Array) -> np.ndarray:
        """The number of tokens in each text."""
        ids, codes, bounds = self._by_word(texts)
        return np.diff(
            sizes_to_bounds(ids.value_lengths().take(codes).to_numpy())[bounds]
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """The ids of each text."""
        ids, codes, bounds = self._by_word(texts)
        in_order = ids.take(codes)
        return to_list_array(in_order.values, in_order.offsets.to_numpy()[bounds])

    def _by_word(self, texts: pa.Array) -> tuple[pa.ListArray, pa.Array, np.ndarray]:
        """The ids of the different words, each word's place among those, and the texts' bounds."""
        words, bounds = self._cut(texts, self.cuts_before)
        numbered = words.dictionary_encode()
        return self._ids_from_memory(numbered.dictionary), numbered.indices, bounds

    def _ids_from_memory(self, words: pa.Array) -> pa.ListArray:
        """The ids of different ``words``. Those met first, mostly the common ones, stay longest."""
        if self._memory.nbytes > _CACHE_BYTES:
            self._memory = self._memory.slice(
                0, len(self._memory) // 2
            ).combine_chunks()
        # The memory is looked up among the words, as their hash table is by far the smaller one.
        places = pc.index_in(self._memory["word"], words)
        known = places.drop_null().to_numpy()
        known_ids = self._memory["ids"].filter(places.is_valid())
        new = np.delete(np.arange(len(words)), known)
        learnt = self._learn(words.take(new))
        self._memory = (
            pa.concat_tables([self._memory, learnt]) if len(new) else self._memory
        )
        ids = pa.concat_arrays([*known_ids.chunks, *learnt["ids"].chunks])
        return ids.take(np.argsort(np.concatenate([known, new])))

    def _learn(self, words: pa.Array) -> pa.Table:
        return pa.table({"word": words, "ids": self._ids(words)})

    def _ids(self, pieces: pa.Array) -> pa.ListArray:
        ids, bounds = [], [0]
        for part in slice_by_bytes(pieces, _BYTES_PER_CALL):
            for encoded in self._encode(
                pieces[part].to_numpy(zero_copy_only=False).tolist()
            ):
                ids += encoded
                bounds.append(len(ids))
        return to_list_array(np.array(ids, np.uint32), np.array(bounds))

    def _cut(self, texts: pa.Array, marks: bytes) -> tuple[pa.Array, np.ndarray]:
        """The pieces of all texts, and bounds that say which pieces make up each text."""
        data, bounds = utf8_bytes(texts)
        if self._space_first:
            data = np.insert(data, bounds[:-1], ord(" "))
            bounds = bounds + np.arange(len(bounds))
        cuts = _find_word_ends(data, bounds, marks)
        earlier_cuts = np.searchsorted(cuts, bounds)
        pieces = to_string_array(data, np.insert(cuts, earlier_cuts, bounds))
        return pieces, earlier_cuts + np.arange(len(bounds))


def _find_word_ends(data: np.ndarray, bounds: np.ndarray, marks: bytes) -> np.ndarray:
    """The places inside texts where one of ``marks`` follows a word and more text follows it."""
    is_mark = np.zeros(len(data) + 1, bool)
    for mark in marks:
        is_mark[:-1] |= data == mark
    is_mark[bounds] = is_mark[bounds - 1] = False
    places = np.flatnonzero(is_mark)
    last, second_last, third_last = (
        data.take(places - back, mode="clip") for back in (1, 2, 3)
    )
    # No white space character has these leading bytes in UTF-8.
    after_ink = (
        ((last > 0x20) & (last < 0x7F))
        | ((second_last >= 0xC3) & (second_last <= 0xDF))
        | ((third_last >= 0xE4) & (third_last <= 0xED))
    )
    return places[np.where(data[places] <= ord(" "), after_ink, is_alphanumeric(last))]
