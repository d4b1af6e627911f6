"""Unicode script detection and tokenization of text into single-script words."""

import unicodedata
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from riskloom.llm.arrays import (
    binary_array,
    distinct,
    flatten_bytes,
    lengths_to_offsets,
    run_offsets,
    run_starts,
)

# The Unicode blocks of each script, as inclusive code point ranges.
SCRIPT_RANGES = {
    "Latin": [(0x0041, 0x036F), (0x1E00, 0x1EFF), (0x2C60, 0x2C7F), (0xA720, 0xA7FF)],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F), (0x2DE0, 0x2DFF), (0xA640, 0xA69F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF), (0xFB1D, 0xFB4F)],
    "Arabic": [(0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Gurmukhi": [(0x0A00, 0x0A7F)],
    "Gujarati": [(0x0A80, 0x0AFF)],
    "Oriya": [(0x0B00, 0x0B7F)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Telugu": [(0x0C00, 0x0C7F)],
    "Kannada": [(0x0C80, 0x0CFF)],
    "Malayalam": [(0x0D00, 0x0D7F)],
    "Sinhala": [(0x0D80, 0x0DFF)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Lao": [(0x0E80, 0x0EFF)],
    "Tibetan": [(0x0F00, 0x0FFF)],
    "Myanmar": [(0x1000, 0x109F)],
    "Georgian": [(0x10A0, 0x10FF), (0x1C90, 0x1CBF)],
    "Hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7FF)],
    "Ethiopic": [(0x1200, 0x139F)],
    "Khmer": [(0x1780, 0x17FF)],
    "Kana": [(0x3040, 0x30FF), (0xFF66, 0xFF9F)],
    "Han": [(0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)],
}

NO_SCRIPT = 0
OTHER_SCRIPT = len(SCRIPT_RANGES) + 1
SCRIPT_COUNT = OTHER_SCRIPT + 1


@dataclass(frozen=True)
class Words:
    """Word occurrences and their distinct lowercase forms for a batch of texts."""

    text_offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    forms: np.ndarray
    form_points: np.ndarray
    form_offsets: np.ndarray
    form_scripts: np.ndarray


def script_of(character: str) -> int:
    """Return the script id of a letter or combining mark, or ``NO_SCRIPT`` for other characters."""
    if unicodedata.category(character)[0] not in "LM":
        return NO_SCRIPT
    for script_id, ranges in enumerate(SCRIPT_RANGES.values(), start=1):
        if any(first <= ord(character) <= last for first, last in ranges):
            return script_id
    return OTHER_SCRIPT


def split_words(texts: pa.Array) -> Words:
    """Split UTF-8 texts into maximal single-script runs that contain at least one letter.

    ``starts`` and ``ends`` are character offsets relative to the text containing the word.
    """
    decoded = [text.decode(errors="replace") + "\n" for text in texts.to_pylist()]
    text_starts = lengths_to_offsets(np.array([len(text) for text in decoded]))
    code_points = np.frombuffer("".join(decoded).encode("utf-32-le"), np.uint32)

    scripts = np.zeros(0x110000, np.uint8)
    to_lower = np.zeros(0x110000, np.uint32)
    is_letter = np.zeros(0x110000, bool)
    for code_point in np.flatnonzero(np.bincount(code_points)).tolist():
        lower = chr(code_point).lower()[0]
        to_lower[code_point], is_letter[code_point] = (
            ord(lower),
            chr(code_point).isalpha(),
        )
        scripts[code_point] = scripts[ord(lower)] = script_of(lower)

    runs = run_offsets(run_starts(scripts[code_points]))
    word_runs = np.flatnonzero(
        np.logical_or.reduceat(is_letter[code_points], runs[:-1])
    )
    unique_forms, form_ids = distinct(
        binary_array(to_lower[code_points], runs).take(word_runs)
    )
    form_bytes, byte_offsets = flatten_bytes(unique_forms)
    form_points = form_bytes.view(np.uint32)
    form_offsets = byte_offsets // 4

    starts = runs[word_runs]
    ends = runs[word_runs + 1]
    text_offsets = np.searchsorted(starts, text_starts)
    base_offsets = np.repeat(text_starts[:-1], np.diff(text_offsets))
    form_scripts = scripts[form_points[form_offsets[:-1]]]
    starts = starts - base_offsets
    ends = ends - base_offsets
    return Words(
        text_offsets, starts, ends, form_ids, form_points, form_offsets, form_scripts
    )
