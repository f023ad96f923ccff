"""Line-first quality rules: drop bad lines, then judge what is left.

Each line is tested on its own for punctuation, navigation and boilerplate;
failing lines are removed.  A document that loses too large a share of its
words is rejected.  Rejection on a whole-text basis (too short, too
repetitive) is decided from counts over the original text.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewire.llm.common import TEXTS_AT_ONCE, WHITE_SPACE, map_rows, small_batches

SYMBOLS = "#*$%&|<>"
SENTENCE_MARK = re.compile(r"[.!?:;…。！？]")
# Marks that stack up in decorated or shouted text: "!!", "***", "%%%".
STACKED_MARKS = re.compile(r"[!?#*$%&~=_^]{2,}")
SEPARATOR = re.compile(r"(?:^|\s)[|›»>·•/](?=\s|$)")
NAVIGATION_WORD = (
    r"^\W*(?:home|homepage|menu|search|login|log in|sign in|sign up|register|next|previous|back to top|share|print|sitemap|"
    r"skip to content|read more|startseite|anmelden|registrieren|suche|suchen|accueil|connexion|recherche|rechercher|inicio|buscar)"
    r"(?!\w|[-'’]\w)"
)
# Further words are menu items behind separators; only a line without a
# sentence mark may hold them without.
MENU_ITEMS = re.compile(NAVIGATION_WORD + r"(?:(?:\s*[|›»>·•/]\s*|\s+-\s+)\w+){0,3}\W*$", re.IGNORECASE)
MENU_WORDS = re.compile(NAVIGATION_WORD + r"(?:(?:\s*[|›»>·•/-]\s*|\s+)\w+){0,3}\W*$", re.IGNORECASE)
BOILERPLATE = re.compile(
    r"all rights reserved|alle rechte vorbehalten|tous droits réservés|todos los derechos reservados|"
    r"licensed under|released under the|copyright (?:©|\(c\)|\d{4})|©\s*\d{4}|terms (?:of use|and conditions)|"
    r"privacy policy|use cookies|cookie policy|enable javascript|subscribe to our newsletter",
    re.IGNORECASE,
)


@dataclass(frozen=True)
class LineRules:
    """Limits of the line rules and of the verdict on documents."""

    stacked_share: float = 0.2  # words with stacked marks, of all words in the line
    separator_share: float = 0.2  # separators standing alone, of all words in the line
    unmarked_words: int = 60  # a line this long must hold a sentence mark
    boilerplate_words: int = 30  # longer lines only mention such phrases
    lost_share: float = 0.5  # of a document's words; beyond it the document is rejected
    least_words: int = 50  # shorter documents are rejected
    repeated_share: float = 0.5  # of words in repeated three-word windows


def line_fault(line: str, rules: LineRules = LineRules()) -> str | None:
    """Which rule a line breaks: punctuation, navigation, boilerplate or None.

    Lines without a word break none.
    """
    n_words = len(line.split())
    if not n_words:
        return None
    stacked = len(STACKED_MARKS.findall(line))
    if stacked and stacked >= rules.stacked_share * n_words and stacked > 1:
        return "punctuation"
    if n_words >= rules.unmarked_words and not SENTENCE_MARK.search(line):
        return "punctuation"
    separators = len(SEPARATOR.findall(line))
    if separators > 1 and separators >= rules.separator_share * n_words:
        return "navigation"
    if n_words <= 6 and (MENU_ITEMS if SENTENCE_MARK.search(line) else MENU_WORDS).match(line):
        return "navigation"
    if n_words <= rules.boilerplate_words and BOILERPLATE.search(line):
        return "boilerplate"
    return None


def repeated_words(words: list) -> int:
    """Words inside three-word windows that occur at least twice."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    counts = Counter(windows)
    total = end = 0
    for start, window in enumerate(windows):
        if counts[window] > 1:
            total += start + 3 - max(start, end)
            end = start + 3
    return total


def text_counts(text: str) -> tuple[int, int, int, int, int]:
    """Words, their characters, symbols, repeated lines and repeated words."""
    words = text.encode("utf-8").split()
    word_chars = len(text) - sum(map(text.count, WHITE_SPACE))
    symbols = sum(map(text.count, SYMBOLS))
    lines = [line for line in text.split("\n") if line.strip(WHITE_SPACE)]
    return len(words), word_chars, symbols, len(lines) - len(set(lines)), repeated_words(words)


def clean_lines(text: str, rules: LineRules = LineRules()) -> tuple[str, Counter]:
    """The text without failing lines, and the words removed by each rule."""
    kept, removed = [], Counter()
    for line in text.split("\n"):
        fault = line_fault(line, rules)
        if fault:
            removed[fault] += len(line.encode("utf-8").split())
        else:
            kept.append(line)
    return "\n".join(kept), removed


def judge_documents(docs: DataFrame, rules: LineRules = LineRules(), with_text: bool = False) -> DataFrame:
    """One row per document: ``doc_id``, the counts of the original text, the
    words removed by each line rule, ``base_failed`` and ``kept``.

    A null or empty text has no words and fails.  Repeated rows are judged
    each on its own; other columns are ignored.  ``with_text`` adds the
    cleaned text as ``clean_text``.
    """
    schema = (
        "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
        "base_failed boolean, kept boolean, punctuation_words long, navigation_words long, boilerplate_words long"
    )
    if with_text:
        schema += ", clean_text string"

    def judge(batches: Iterator[list]) -> Iterator[list]:
        for ids, texts in batches:
            rows = []
            for doc_id, text in zip(ids, texts):
                text = text or ""
                counts = text_counts(text)
                n_words, n_repeated = counts[0], counts[-1]
                failed = n_words < rules.least_words or n_repeated > rules.repeated_share * n_words
                clean, removed = clean_lines(text, rules)
                kept = not failed and sum(removed.values()) <= rules.lost_share * n_words
                row = (doc_id, *counts, failed, kept, *(removed[x] for x in ("punctuation", "navigation", "boilerplate")))
                rows.append(row + (clean,) if with_text else row)
            if rows:
                yield list(zip(*rows))

    return map_rows(docs, ["doc_id", "text"], schema, judge, most=TEXTS_AT_ONCE)


def keep_good_documents(docs: DataFrame, rules: LineRules = LineRules()) -> DataFrame:
    """The documents that pass, their text without failing lines.

    Columns stay as they are; ``n_chars``, where present, follows the text.
    """
    fields = docs.schema

    def clean(text: str | None) -> str | None:
        text = text or ""
        counts = text_counts(text)
        if counts[0] < rules.least_words or counts[-1] > rules.repeated_share * counts[0]:
            return None
        cleaned, removed = clean_lines(text, rules)
        return cleaned if sum(removed.values()) <= rules.lost_share * counts[0] else None

    def run(batches: Iterator) -> Iterator:
        import pyarrow as pa

        for batch in small_batches(batches, TEXTS_AT_ONCE):
            texts = pa.array([clean(text) for text in batch.column("text").to_pylist()], batch.schema.field("text").type)
            at = batch.schema.get_field_index("text")
            yield batch.set_column(at, batch.schema.field("text"), texts).filter(texts.is_valid())

    cleaned = docs.mapInArrow(run, fields)
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("n_chars", F.length("text").cast(fields["n_chars"].dataType))
    return cleaned
