"""Scoring of word n-grams within a sentence, each passed to the subsequence kernel as a single string."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rowmend.llm.arrays import sizes_to_offsets, concat_ranges, to_list_array
from rowmend.llm.string_kernel import WordScorer

SPACE = " "

Windows = tuple[np.ndarray, pa.DictionaryArray, np.ndarray]
"""Parallel arrays holding each window's first word index, phrase and margin."""


def _build_phrases(
    words: pa.StringArray, starts: np.ndarray, widths: np.ndarray
) -> pa.StringArray:
    """Join ``words[start : start + width]`` into a space-separated phrase for each start and width."""
    return pc.binary_join(
        to_list_array(
            words.take(concat_ranges(starts, widths)), sizes_to_offsets(widths)
        ),
        SPACE,
    )


@dataclass(frozen=True)
class PhraseScorer:
    """Scores all sliding windows of words, for each window size in ``widths``.

    The kernel must pad both ends with `SPACE`, so that each padded window is a substring of the space-joined text.
    """

    scorer: WordScorer
    widths: tuple[int, ...]

    def find(
        self, tokens: pa.DictionaryArray, ends_sentence: np.ndarray, floor: float
    ) -> Iterator[Windows]:
        """For each width, yield the windows of ``tokens`` within one sentence whose margin exceeds ``floor``.

        Empty tokens are skipped. A window is only materialised if the upper bound on its margin exceeds ``floor``.
        """
        lengths = pc.utf8_length(tokens.dictionary).to_numpy()[
            tokens.indices.to_numpy()
        ]
        positions = np.flatnonzero(lengths)
        words = tokens.take(positions).dictionary_decode()
        sentence_ids = sizes_to_offsets(ends_sentence)[positions]
        text = pc.binary_join(
            to_list_array(words, sizes_to_offsets([len(words)])), SPACE
        )[0].as_py()
        get_upper_bounds = self.scorer.ceilings(SPACE + text + SPACE)
        space_offsets = sizes_to_offsets(lengths[positions] + 1)
        for width in self.widths:
            starts = np.arange(len(words) - width + 1)
            starts = starts[sentence_ids[starts] == sentence_ids[starts + width - 1]]
            starts = starts[
                get_upper_bounds(
                    space_offsets[starts], space_offsets[starts + width] + 1
                )
                > floor
            ]
            phrases = _build_phrases(
                words, starts, np.full(len(starts), width)
            ).dictionary_encode()
            margins = self.scorer.margins(phrases.dictionary.to_pylist())[
                phrases.indices.to_numpy()
            ]
            yield positions[starts[margins > floor]], phrases.filter(
                margins > floor
            ), margins[margins > floor]
