"""Unicode script lookup tables for classifying letters by writing system."""

import sys

import numpy as np

# The main Unicode blocks of each script. Han and kana are grouped because Japanese text mixes them.
_UNICODE_BLOCKS = {
    "latin": ((0x0041, 0x02FF), (0x1E00, 0x1EFF), (0xFB00, 0xFB06), (0xFF21, 0xFF5A)),
    "greek": ((0x0370, 0x03FF), (0x1F00, 0x1FFF)),
    "cyrillic": ((0x0400, 0x052F),),
    "armenian": ((0x0530, 0x058F),),
    "hebrew": ((0x0590, 0x05FF),),
    "arabic": ((0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)),
    "devanagari": ((0x0900, 0x097F),),
    "bengali": ((0x0980, 0x09FF),),
    "gurmukhi": ((0x0A00, 0x0A7F),),
    "gujarati": ((0x0A80, 0x0AFF),),
    "tamil": ((0x0B80, 0x0BFF),),
    "telugu": ((0x0C00, 0x0C7F),),
    "kannada": ((0x0C80, 0x0CFF),),
    "malayalam": ((0x0D00, 0x0D7F),),
    "thai": ((0x0E00, 0x0E7F),),
    "georgian": ((0x10A0, 0x10FF),),
    "ethiopic": ((0x1200, 0x139F),),
    "hangul": ((0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)),
    "han_and_kana": (
        (0x3005, 0x30FF),
        (0x3400, 0x9FFF),
        (0xF900, 0xFAFF),
        (0x20000, 0x323AF),
    ),
}

NO_LETTER = 0
SCRIPTS = ("no_letter", *_UNICODE_BLOCKS, "other")


def build_letter_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build tables mapping each code point to its `SCRIPTS` index and lowercase form (a space for non-letters)."""
    characters = np.arange(sys.maxunicode + 1, dtype=np.uint32).view("<U1")
    script_ids = np.full(len(characters), len(SCRIPTS) - 1, np.uint8)
    for script, blocks in _UNICODE_BLOCKS.items():
        for first, last in blocks:
            script_ids[first : last + 1] = SCRIPTS.index(script)
    script_ids[~np.strings.isalpha(characters)] = NO_LETTER
    is_upper = np.strings.isupper(characters)
    characters[is_upper] = np.strings.lower(characters[is_upper])
    characters[script_ids == NO_LETTER] = " "
    return script_ids, characters.view(np.uint32)
