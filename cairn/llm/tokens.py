"""Token ids of whole texts, with each distinct word sent to the tokenizer once per worker."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Distinct word parts that a worker remembers; beyond that it starts afresh, which changes speed only.
REMEMBERED_PARTS = 3_000_000
# Token ids put together at a time.
IDS_AT_ONCE = 2_000_000
# Marks that may follow a word.  The tokenizer takes a run of them as one unit apart from the word;
# apostrophes are left out, since it knows endings such as 's.
_MARKS = "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"
_LATIN_WORD = "^[A-Za-zÀ-ÖØ-öø-ÿ]*$"


class WordEncoder:
    """Encodes texts with a lower-casing tokenizer that drops white space and marks word ends.

    For such a tokenizer the ids of a text are those of its words in order.  Words in Latin letters
    are cut into the bare word and the marks after it; any other word is encoded as it stands.
    """

    def __init__(self, path: str, word_end: str = "</w>"):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith(word_end)]] = True
        self._forget()

    def _forget(self) -> None:
        self.parts = pa.array([], pa.string())
        self.starts = np.zeros(1, dtype=np.int64)  # of each part's ids in self.ids, and their end
        self.ids = np.zeros(0, dtype="<u4")

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text, in order, as little-endian unsigned 32-bit integers; NULL is empty."""
        words = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
        coded = words.flatten().dictionary_encode()
        starts, ids = self._distinct(coded.dictionary)
        lengths, codes = np.diff(starts), coded.indices.to_numpy()
        offsets = words.offsets.to_numpy() - words.offsets[0].as_py()
        ends = np.concatenate(([0], np.cumsum(lengths[codes])))[offsets]  # of each text, in ids
        first = 0
        while first < len(texts):
            last = max(first + 1, int(np.searchsorted(ends, ends[first] + IDS_AT_ONCE, "right")) - 1)
            part = codes[offsets[first] : offsets[last]]
            out = ids[_spans(starts[part], lengths[part])]
            for k in range(first, last):
                yield out[ends[k] - ends[first] : ends[k + 1] - ends[first]]
            first = last

    def _distinct(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Where each word's ids start (and the last ones end), and the ids."""
        bare = pc.utf8_rtrim(words, characters=_MARKS)
        marks = pc.subtract(pc.binary_length(words), pc.binary_length(bare)).to_numpy()
        latin = pc.match_substring_regex(bare, _LATIN_WORD).to_numpy(zero_copy_only=False)
        marks = np.where(latin, marks, 0)
        pieces = [pc.if_else(pa.array(latin), pc.utf8_lower(bare), words)]
        at = [np.arange(len(words)) * 2]
        for k in np.unique(marks[marks > 0]).tolist():
            these = np.flatnonzero(marks == k)
            pieces.append(pc.utf8_slice_codeunits(words.take(pa.array(these)), start=-k))
            at.append(these * 2 + 1)
        coded = pa.concat_arrays(pieces).dictionary_encode()
        known = self._known(coded.dictionary)[coded.indices.to_numpy()]
        of = np.full(2 * len(words), -1)
        of[np.concatenate(at)] = known
        lengths = np.where(of < 0, 0, np.diff(self.starts)[of] if len(self.parts) else 0)
        ids = self.ids[_spans(self.starts[of], lengths)]
        return np.concatenate(([0], np.cumsum(lengths)))[::2], ids

    def _known(self, parts: pa.Array) -> np.ndarray:
        """The number of each part, after new ones have been encoded."""
        if len(self.parts) + len(parts) > REMEMBERED_PARTS:
            self._forget()
        found = pc.index_in(parts, value_set=self.parts)
        new = parts.filter(pc.is_null(found))
        if not len(new):
            return found.to_numpy()
        latin = pc.and_(pc.match_substring_regex(new, _LATIN_WORD), pc.greater(pc.binary_length(new), 0))
        plain, other = new.filter(latin), new.filter(pc.invert(latin))
        ids = np.array(self._ids([" ".join(plain.to_pylist())])[0], dtype="<u4")
        ends = np.flatnonzero(self.ends_word[ids]) + 1
        if len(ends) != len(plain):
            raise ValueError("the tokenizer doesn't end each word with a token of its own")
        rest = self._ids(other.to_pylist())
        lengths = np.concatenate((np.diff(ends, prepend=0), np.array([len(x) for x in rest], dtype=np.int64)))
        self.ids = np.concatenate((self.ids, ids, np.array([i for x in rest for i in x], dtype="<u4")))
        self.starts = np.concatenate((self.starts, self.starts[-1] + np.cumsum(lengths)))
        self.parts = pa.concat_arrays([self.parts, plain, other])
        return pc.index_in(parts, value_set=self.parts).to_numpy()

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [x.ids for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


def _spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions starts[0], starts[0] + 1, ... of each span, one span after the other."""
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(int(lengths.sum()))
