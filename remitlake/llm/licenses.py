"""License notice detection using conditional compression.

A block of text that contains a template compresses much better when zstandard is given the template
as a raw dictionary. Blocks with a license keyword are compressed with every template, and templates are
ranked by bytes saved. Compression is insensitive to a changed digit or an added "not", so the top
candidates are then verified by word-level alignment with the block.
"""

import math
import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from difflib import SequenceMatcher
from typing import NamedTuple

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from remitlake.llm.batches import limit_arrow_batch_size, cache_per_worker
from remitlake.llm.columns import valid_utf8_text, text_or_empty, expand_struct
from remitlake.llm.license_notices import TEMPLATES, Template

# Every template contains one of these keywords, so text without any can be skipped.
LICENSE_KEYWORD_PATTERN = r"(?i)licen[cs]|reserved|permission|redistribution|domain|commons|\bcc[-\s]?(?:by|0)"

_NOTICES_SCHEMA = """array<struct<
    license string, confirmed boolean, begin int, end int, reduction double, agreement int,
    missing array<string>, added array<string>
>>"""

# Matches a word or a version number. The first alternative skips list item numbers.
_WORD = re.compile(r"(?<![^\n])[ \t#*/;]{0,8}\(?\d[.)] |(\d+(?:\.\d+)*|[^\W\d_]+)")
_REST_OF_WORD = re.compile(r"((?<=\S)\S+)?")
# Maps equivalent terms in a notice to a canonical form.
_SYNONYMS = {
    "licence": "license",
    "v": "version",
    **dict.fromkeys(
        ("available", "distributed", "licenced", "published", "released"), "licensed"
    ),
}
# Words whose absence or presence does not change what a notice grants.
_STOP_WORDS = frozenset(
    "a an and the this of or terms version code file library program software work".split()
)
_NEGATION = re.compile(r"(?i)(\bnot|\bnever|\bno longer|n['’]t)\s+$")

_MAX_WORD_CHARS = 30
_MIN_SEARCH_RADIUS = 128
_MAX_CANDIDATES = 4
_MIN_REDUCTION = 0.3
_MIN_MATCH_RATIO = 0.75

Span = tuple[int, int]


class Notice(NamedTuple):
    license: str
    confirmed: bool
    begin: int
    end: int
    reduction: float
    agreement: int
    missing: list[str]
    added: list[str]

    def merit(self) -> tuple[int, bool]:
        return self.agreement, self.confirmed


def _tokenize_span(text: str, begin: int, end: int) -> tuple[list[str], list[Span]]:
    """Return the normalized words in ``text[begin:end]`` and their spans in ``text``."""
    matches = [match for match in _WORD.finditer(text, begin, end) if match[1]]
    words = [match[1].lower().removesuffix(".0") for match in matches]
    return [_SYNONYMS.get(word, word) for word in words], [
        match.span() for match in matches
    ]


def _align_to_word_ends(text: str, *offsets: int) -> list[int]:
    """Return ``offsets``, advancing any that fall inside a word to the end of that word."""
    return [
        _REST_OF_WORD.match(text, offset, offset + _MAX_WORD_CHARS).end()
        for offset in offsets
    ]


def _apply_negation(notice: Notice, text: str) -> Notice:
    negation = _NEGATION.search(
        text, max(notice.begin - _MAX_WORD_CHARS, 0), notice.begin
    )
    return (
        notice._replace(confirmed=False, added=[negation[1], *notice.added])
        if negation
        else notice
    )


def _build_compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    raw_dict = zstandard.ZstdCompressionDict(
        dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    # Disable literal compression: Huffman table sizes vary by more bytes than a short notice saves.
    params = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_FAST,
        target_length=1,
        min_match=4,
        hash_log=12,
        window_log=17,
    )
    return zstandard.ZstdCompressor(dict_data=raw_dict, compression_params=params)


class _CompiledTemplate:
    """A tokenized license template with its compressor and sequence matcher."""

    def __init__(self, template: Template, baseline: zstandard.ZstdCompressor):
        self.license = template.license
        self.words, _ = _tokenize_span(template.text, 0, len(template.text))
        data = " ".join(self.words).encode()
        self.compress = _build_compressor(data).compress
        self.full_saving = max(
            len(baseline.compress(data)) - len(self.compress(data)), 1
        )
        self._matcher = SequenceMatcher(b=self.words, autojunk=False)

    def aligned(
        self, words: list[str], spans: list[Span], reduction: float
    ) -> Notice | None:
        """Align ``words`` with the template and return the best match, or None if too few words match."""
        self._matcher.set_seq1(words)
        anchor = self._matcher.find_longest_match()
        margin = 3 + len(self.words) // 4
        offset = max(anchor.a - anchor.b - margin, 0)
        self._matcher.set_seq1(
            words[offset : anchor.a - anchor.b + len(self.words) + margin]
        )
        runs = self._matcher.get_matching_blocks()
        matched = {
            offset + run.a + i: run.b + i for run in runs for i in range(run.size)
        }
        missing = [
            self.words[i]
            for i in sorted({*range(len(self.words))} - {*matched.values()})
        ]
        if len(matched) <= _MIN_MATCH_RATIO * len(self.words):
            return None
        start, stop = min(matched), max(matched)
        added = [words[i] for i in range(start, stop) if i not in matched]
        n_changes = sum(word not in _STOP_WORDS for word in missing + added)
        begin = spans[start][0]
        end = spans[stop][1]
        agreement = len(matched) - n_changes
        return Notice(
            self.license,
            not n_changes,
            begin,
            end,
            reduction,
            agreement,
            missing,
            added,
        )


class LicenseScanner:
    """Reusable scanner that detects license notices in text."""

    def __init__(
        self,
        templates: Sequence[tuple[str, str]] = TEMPLATES,
        keyword_pattern: str = LICENSE_KEYWORD_PATTERN,
    ):
        # The baseline uses a dummy dictionary so that sizes with and without a template are comparable.
        self._unaided = _build_compressor(bytes(16))
        self._cue = re.compile(keyword_pattern)
        # A long block would mask the savings of a short template, so group templates by search
        # radius: a length that fits the template plus comment markers on each line.
        self._by_reach = defaultdict(list)
        for template in templates:
            compiled = _CompiledTemplate(Template(*template), self._unaided)
            radius = max(2 * len(" ".join(compiled.words)), _MIN_SEARCH_RADIUS)
            self._by_reach[2 ** math.ceil(math.log2(radius))].append(compiled)

    def notices(self, text: str) -> list[Notice]:
        """Return the notices in text order, resolving overlaps by highest ``agreement``."""
        candidates = [
            notice
            for radius, templates in self._by_reach.items()
            for begin in range(0, max(len(text) - radius, 1), radius)
            for notice in self._in_block(
                templates, text, *_align_to_word_ends(text, begin, begin + 2 * radius)
            )
        ]
        selected = []
        for notice in sorted(candidates, key=lambda notice: notice.begin):
            if not selected or selected[-1].end <= notice.begin:
                selected.append(notice)
            elif notice.merit() > selected[-1].merit():
                selected[-1] = notice
        return selected

    def _in_block(
        self, templates: list[_CompiledTemplate], text: str, begin: int, end: int
    ) -> Iterator[Notice]:
        """Yield the best notice in a block, then repeat the search on either side of it."""
        spans = [(begin, end)]
        while spans:
            span = spans.pop()
            if self._cue.search(text, *span) and (
                notice := self._best(templates, *_tokenize_span(text, *span))
            ):
                yield _apply_negation(notice, text)
                spans += [(span[0], notice.begin), (notice.end, span[1])]

    def _best(
        self, templates: list[_CompiledTemplate], words: list[str], spans: list[Span]
    ) -> Notice | None:
        data = " ".join(words).encode()
        baseline_size = len(self._unaided.compress(data))
        bytes_saved = {
            template: baseline_size - len(template.compress(data))
            for template in templates
        }
        reductions = {
            template: bytes_saved[template] / template.full_saving
            for template in templates
        }
        candidates = [
            template for template in templates if reductions[template] >= _MIN_REDUCTION
        ]
        # Absolute savings favour long templates and relative savings favour short ones, so rank by both.
        rankings = [
            sorted(candidates, key=metric.get, reverse=True)
            for metric in (bytes_saved, reductions)
        ]
        top_candidates = dict.fromkeys(
            template for ranking in rankings for template in ranking[:_MAX_CANDIDATES]
        )
        matches = [
            template.aligned(words, spans, reductions[template])
            for template in top_candidates
        ]
        return max(filter(None, matches), key=Notice.merit, default=None)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    keyword_pattern: str = LICENSE_KEYWORD_PATTERN,
) -> DataFrame:
    """Add a sorted array of confirmed ``licenses`` and an array of all detected ``notices`` to ``docs``.

    A notice spans the code points ``[begin, end)``. ``reduction`` is the bytes saved by its template,
    relative to the savings on the template's own text. ``missing`` and ``added`` list the differing words,
    ignoring case and punctuation. ``agreement`` is the number of matching words minus significant
    differences. A notice with significant differences is listed for review but not ``confirmed``.

    Each template must match ``keyword_pattern``. Null or empty text produces two empty arrays.
    """
    if uncued := [
        template.license
        for template in templates
        if not re.search(keyword_pattern, template.text)
    ]:
        raise ValueError(f"No cue occurs in a template of {uncued}")
    get_scanner = cache_per_worker(
        docs.sparkSession, LicenseScanner, list(map(tuple, templates)), keyword_pattern
    )
    notices_type = DataType.fromDDL(_NOTICES_SCHEMA)
    arrow_type = to_arrow_type(notices_type)

    @F.arrow_udf(notices_type)
    def scan(texts: pa.Array) -> pa.Array:
        return pa.array(
            [get_scanner().notices(text) if text else [] for text in texts.to_pylist()],
            arrow_type,
        )

    # Prefilter in the JVM so that only texts with a keyword are sent to Python.
    notices = scan(F.when(text_or_empty().rlike(keyword_pattern), valid_utf8_text()))
    scanned = expand_struct(
        limit_arrow_batch_size(docs), F.struct(notices.alias("notices"))
    )
    confirmed = F.filter("notices", lambda notice: notice["confirmed"])["license"]
    return expand_struct(
        scanned, F.struct(F.array_sort(F.array_distinct(confirmed)).alias("licenses"))
    )
