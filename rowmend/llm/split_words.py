"""Match known words that have been split by whitespace, such as "block head" or "bl ock head"."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


@dataclass(frozen=True)
class SplitWords:
    """The ``words`` to match and all their proper prefixes (``beginnings``)."""

    words: pa.StringArray
    beginnings: pa.StringArray

    @classmethod
    def of(cls, words: Sequence[str]) -> "SplitWords":
        prefixes = {word[:end] for word in words for end in range(1, len(word))}
        return cls(
            pa.array(words, pa.string()), pa.array(sorted(prefixes), pa.string())
        )

    def find(
        self, tokens: pa.DictionaryArray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and word index wherever two or more consecutive ``tokens`` in a text form a word.

        ``offsets`` delimits each text's tokens. A candidate is extended only while it is a prefix of some word
        and has no more tokens than bytes, so a long run of empty tokens terminates it.
        """
        is_last = np.zeros(len(tokens) + 1, bool)
        is_last[offsets[1:] - 1] = True
        starts = np.flatnonzero(
            self._begin_a_word(tokens.dictionary)[tokens.indices.to_numpy()]
            & ~is_last[:-1]
        )
        candidates = tokens.take(starts).dictionary_decode()
        length = 1
        positions = [starts[:0]]
        word_ids = [starts[:0]]
        while len(starts):
            candidates = pc.binary_join_element_wise(
                candidates, tokens.take(starts + length).dictionary_decode(), ""
            )
            match_ids = pc.index_in(candidates, self.words).fill_null(-1).to_numpy()
            positions.append(starts[match_ids >= 0])
            word_ids.append(match_ids[match_ids >= 0])
            can_extend = self._begin_a_word(candidates) & ~is_last[starts + length]
            can_extend &= pc.binary_length(candidates).to_numpy() > length
            starts = starts[can_extend]
            candidates = candidates.filter(can_extend)
            length = length + 1
        return np.concatenate(positions), np.concatenate(word_ids)

    def _begin_a_word(self, strings: pa.StringArray) -> np.ndarray:
        return pc.is_in(strings, self.beginnings).to_numpy(zero_copy_only=False)
