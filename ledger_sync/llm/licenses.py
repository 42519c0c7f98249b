"""License scanning by conditional compression.

A block containing license text compresses better when that text is used as the compression dictionary. Each candidate
block is compressed with every template, the templates are ranked by bytes saved, and the top candidates are verified
with a word-level diff against the text. The scan requires no shuffle.
"""

import re
from collections.abc import Iterator, Sequence
from difflib import SequenceMatcher
from functools import lru_cache
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from ledger_sync.llm import corpus
from ledger_sync.llm.compression import CompressionMeter
from ledger_sync.llm.license_templates import (
    CUE_PATTERN,
    DISTINGUISHING_WORDS,
    TEMPLATES,
    Template,
)

_WORD_PATTERN = re.compile(r"\d+(?:\.\d+)+|[^\W_]+")

# A template is a candidate if it saves at least this fraction of the bytes it saves on its own text.
# Savings are lower when a block repeats the template's words.
_MIN_COMPRESSION_GAIN = 0.15

_NOTICE_TYPE = pa.struct(
    {
        "license": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "saved_bytes": pa.int64(),
        "similarity": pa.float64(),
        "differences": pa.list_(pa.string()),
    }
)


class LicenseScanner:
    """Finds license notices in a text. ``cues`` is a case-insensitive regex that every template must match."""

    def __init__(
        self, templates: Sequence[Template], cues: str, min_similarity: float
    ) -> None:
        self._cues = re.compile(cues, re.IGNORECASE)
        if unmatched := [
            template.license
            for template in templates
            if not self._cues.search(template.text)
        ]:
            raise ValueError(
                f"no cue would lead to the templates of {', '.join(unmatched)}"
            )
        # Short templates are hard to detect in long blocks, so block size scales with template length.
        by_reach = groupby(sorted(templates, key=_reach), _reach)
        self._rankings = [
            _TemplateRanker(list(group), reach, min_similarity)
            for reach, group in by_reach
        ]

    def notices(self, text: str) -> list[dict]:
        """Return verified notices in text order, resolving overlaps by keeping the one that saved the most bytes."""
        cue_offsets = [match.start() for match in self._cues.finditer(text)]
        candidates = [
            notice
            for ranker in self._rankings
            for notice in ranker.notices(text, cue_offsets)
        ]
        covered, selected = np.zeros(len(text), bool), []
        for notice in sorted(candidates, key=lambda notice: -notice["saved_bytes"]):
            if not covered[notice["start"] : notice["end"]].any():
                covered[notice["start"] : notice["end"]] = True
                selected.append(notice)
        return sorted(selected, key=lambda notice: notice["start"])


class _TemplateRanker:
    """Ranks and verifies template matches within ``reach`` characters of a cue."""

    def __init__(
        self, templates: Sequence[Template], reach: int, min_similarity: float
    ) -> None:
        self._templates = templates
        self._reach = reach
        self._min_similarity = min_similarity
        self._wordings = [
            _WORD_PATTERN.findall(template.text.lower()) for template in templates
        ]
        contents = [_encode_words(words) for words in self._wordings]
        self._plain = CompressionMeter()
        self._meters = [CompressionMeter(content) for content in contents]
        self_compressed_sizes = [
            meter.sizes([content])[0] for meter, content in zip(self._meters, contents)
        ]
        self._full_savings = self._plain.sizes(contents) - self_compressed_sizes

    def notices(self, text: str, cues: Sequence[int]) -> Iterator[dict]:
        """Yield notices from bounded blocks that cover each cue plus ``reach`` characters on either side."""
        covered_until = -1
        for cue in cues:
            if cue > covered_until:
                covered_until = cue + self._reach
                yield from self._in_block(
                    text, max(cue - self._reach, 0), covered_until + self._reach
                )

    def _in_block(self, text: str, start: int, end: int) -> Iterator[dict]:
        """Yield the best verified match, mask its words and re-rank, until no candidate passes verification."""
        matches = list(_WORD_PATTERN.finditer(text, start, end))
        # Drop words that may be truncated at the block boundaries.
        matches = matches[start > 0 : len(matches) - (end < len(text))]
        words = [match[0].lower() for match in matches]
        while best_match := next(self._confirmed_winners(words), None):
            word_start, word_end, notice = best_match
            yield notice | {
                "start": matches[word_start].start(),
                "end": matches[word_end - 1].end(),
            }
            words[word_start:word_end] = [""] * (word_end - word_start)

    def _confirmed_winners(self, words: list[str]) -> Iterator[tuple[int, int, dict]]:
        block = [_encode_words(words)]
        savings = self._plain.sizes(block) - [
            meter.sizes(block)[0] for meter in self._meters
        ]
        candidates = np.flatnonzero(
            savings >= _MIN_COMPRESSION_GAIN * self._full_savings
        )
        for index in candidates[np.argsort(-savings[candidates], kind="stable")]:
            start, end, similarity, edits = _align_template(
                self._wordings[index], words
            )
            changed = [word for expected, found in edits for word in expected + found]
            name = self._templates[index].license
            if similarity >= self._min_similarity and not any(
                _is_distinguishing_word(word, name) for word in changed
            ):
                differences = [
                    f"{' '.join(expected)} -> {' '.join(found)}".strip()
                    for expected, found in edits
                ]
                notice = {"license": name, "saved_bytes": int(savings[index])}
                yield start, end, notice | {
                    "similarity": similarity,
                    "differences": differences,
                }


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    cues: str = CUE_PATTERN,
    min_similarity: float = 0.85,
) -> DataFrame:
    """Return each row's ``doc_id``, its distinct ``licenses`` sorted by name, and the matching ``notices``.

    Each notice contains the ``license``, ``start`` and ``end`` offsets in code points, ``saved_bytes``, ``similarity``
    to the template, and ``differences`` formatted as "expected -> found". Matching ignores case, punctuation and line
    breaks. A template is rejected if a number, the license name or another distinguishing word differs. Ties in bytes
    saved are broken by template order.

    Texts are scanned without truncation, and null or empty texts have no notices. Duplicate rows get the same result,
    null ids are preserved, other columns are ignored, and empty input returns no rows.
    """
    scanner_args = (tuple(templates), cues, min_similarity)
    _get_scanner(*scanner_args)

    def scan_batch(texts: pa.Array) -> dict[str, pa.Array]:
        scanner = _get_scanner(*scanner_args)
        notices = [[]] * len(texts)
        for index in pc.indices_nonzero(
            pc.match_substring_regex(texts, cues, ignore_case=True)
        ).to_pylist():
            notices[index] = scanner.notices(texts[index].as_py())
        return {"notices": pa.array(notices, pa.list_(_NOTICE_TYPE))}

    schema = f"notices array<{from_arrow_type(_NOTICE_TYPE).simpleString()}>"
    scanned = corpus.map_texts(
        corpus.texts(docs).select("doc_id", "text"), scan_batch, schema
    )
    return scanned.select(
        "doc_id",
        F.sort_array(F.array_distinct("notices.license")).alias("licenses"),
        "notices",
    )


@lru_cache(maxsize=1)
def _get_scanner(
    templates: tuple[Template, ...], cues: str, min_similarity: float
) -> LicenseScanner:
    return LicenseScanner(templates, cues, min_similarity)


def _reach(template: Template) -> int:
    """Return a search radius of at least twice the template length, to allow for line breaks and comment markers."""
    return 2 << max(len(template.text), 32).bit_length()


def _encode_words(words: Sequence[str]) -> bytes:
    return f"\n {' '.join(words)} ".encode()


def _is_distinguishing_word(word: str, license_name: str) -> bool:
    return (
        word in DISTINGUISHING_WORDS
        or word in _WORD_PATTERN.findall(license_name.lower())
        or any(map(str.isdigit, word))
    )


def _align_template(
    template_words: list[str], words: list[str]
) -> tuple[int, int, float, list[tuple[list[str], list[str]]]]:
    """Align a template around its longest match in ``words`` and return ``(start, end, similarity, edits)``."""
    anchor = SequenceMatcher(
        None, template_words, words, autojunk=False
    ).find_longest_match()
    margin = 2 + len(template_words) // 5
    offset = max(anchor.b - anchor.a - margin, 0)
    window = words[offset : anchor.b - anchor.a + len(template_words) + margin]
    matches = SequenceMatcher(
        None, template_words, window, autojunk=False
    ).get_matching_blocks()[:-1]
    start, end = (
        (offset + matches[0].b, offset + matches[-1].b + matches[-1].size)
        if matches
        else (0, 0)
    )
    span = words[start:end]
    matcher = SequenceMatcher(None, template_words, span, autojunk=False)
    edits = [
        (template_words[i1:i2], span[j1:j2])
        for tag, i1, i2, j1, j2 in matcher.get_opcodes()
        if tag != "equal"
    ]
    return start, end, matcher.ratio(), edits
