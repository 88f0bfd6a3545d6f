"""Rule-based licence detection, using only DataFrame functions and no shuffle.

A text is split into sentences, each is normalised and mapped to the identifiers of known licence sentences, and ordered
rules are matched against the sequence of identifiers. See German, Manabe and Inoue, "A sentence-matching method for
automatic license identification of source code files" (2010).
"""

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_max,
    coalesce,
    col,
    concat,
    get,
    lit,
    lower,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    replace,
    size,
    split,
    struct,
    transform,
    trim,
    when,
)

from forecourt.llm.documents import ids_and_texts
from forecourt.llm.license_rules import (
    CONJUNCTION,
    CATEGORIES,
    CLAUSES,
    CUES,
    NEGATION,
    GRANT,
    names,
    build_rules,
)

# A sentence ends at terminal punctuation (except in abbreviations), at a line without words, or after a licence tag
# line. Other line breaks count as spaces, because notices are line-wrapped and embedded in comments.
_SENTENCE_END = r"[.!?](?<!\s(?:[a-z]|co|corp|inc|ltd)\.)\s|\n[^\p{L}\p{N}\n]*+\n"
_TAG_LINE = r"(?m)(licen[sc]e(?:-identifier)?:.*+)$"
# Placeholder for a run of unrecognised sentences, so that no rule matches across it.
_GAP = "-"


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Detect the licences that apply to each document.

    Returns one row per document: ``doc_id``, its ``licenses`` in rule order, their most restrictive ``category`` (or
    ``none``), and the identifiers of its recognised ``sentences`` in order. Each rule consumes the sentences it
    matches, so earlier rules take precedence.

    A null or empty text has no licence, and long texts are not truncated. Duplicate rows are preserved, ids may be
    null or duplicated, other columns are ignored, and empty input produces empty output.
    """
    identified = ids_and_texts(docs).select(
        "doc_id", _bind_once(lower("text"), _build_sentence_sequence).alias("sequence")
    )
    matched = identified.withColumn("rules", _match_rules(col("sequence")))
    max_restriction = array_max(col("rules")["restriction"])
    return matched.select(
        "doc_id",
        array_distinct(col("rules")["license"]).alias("licenses"),
        coalesce(get(lit(list(CATEGORIES)), max_restriction), lit("none")).alias(
            "category"
        ),
        regexp_extract_all("sequence", lit(r"\w+"), 0).alias("sentences"),
    )


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once however often ``func`` references it."""
    return transform(array(value), lambda x: func(x))[0]


def _has_cue(text: Column) -> Column:
    return reduce(or_, [text.contains(cue) for cue in CUES])


def _build_sentence_sequence(lower_text: Column) -> Column:
    """Convert a text to a string of sentence identifiers, each surrounded by spaces."""
    sentences = split(
        regexp_replace(lower_text, _TAG_LINE, "\n\n$1\n\n"), _SENTENCE_END
    )
    # Drop fragments without two consecutive letters, which are assumed to be clause numbers.
    text_sentences = F.filter(sentences, lambda sentence: sentence.rlike(r"\p{L}\p{L}"))
    identifiers = transform(
        text_sentences,
        lambda sentence: when(
            _has_cue(sentence),
            _bind_once(_normalize_sentence(sentence), _identify_phrases),
        ).otherwise(_GAP),
    )
    sequence = concat(lit(" "), array_join(identifiers, " "), lit(" "))
    return when(
        _has_cue(lower_text), regexp_replace(sequence, f"{_GAP}[ {_GAP}]*", f"{_GAP} ")
    ).otherwise("")


def _normalize_sentence(sentence: Column) -> Column:
    return replace(
        trim(regexp_replace(sentence, r"[^\p{L}\p{N}]+", " ")),
        lit("licenc"),
        lit("licens"),
    )


def _identify_phrases(sentence: Column) -> Column:
    """Return the identifiers of the known phrases in a normalised sentence. A long sentence may contain several."""
    name_patterns = names()
    prefix = rf"(?:(?:{NEGATION} )?{GRANT}|\G{CONJUNCTION})"
    any_phrase = rf"\b(?:{'|'.join(CLAUSES.values())}|{prefix} (?:{'|'.join(name_patterns.values())}))\b"
    patterns = (
        {"denial": NEGATION}
        | CLAUSES
        | {name: f"{prefix} {pattern}" for name, pattern in name_patterns.items()}
    )

    def classify_phrase(phrase: Column) -> Column:
        return coalesce(
            *[
                when(phrase.rlike(rf"^(?:{pattern})\b"), name)
                for name, pattern in patterns.items()
            ]
        )

    # Capture trailing context with each phrase, because some patterns use a lookahead.
    phrases = regexp_extract_all(
        sentence, lit(f"(?=({any_phrase}.{{0,20}})){any_phrase}"), 1
    )
    phrase_ids = array_join(transform(phrases, classify_phrase), " ")
    return _bind_once(
        phrase_ids,
        lambda identifiers: when(identifiers != "", identifiers).otherwise(_GAP),
    )


def _match_rules(sequence: Column) -> Column:
    """Return the matching rules in order. Each match is replaced with a gap so later rules cannot reuse it."""
    rules = array(
        *[
            struct(
                lit(rule.license).alias("license"),
                lit(CATEGORIES.index(rule.category)).alias("restriction"),
                lit(f" {rule.sentences}(?= )").alias("pattern"),
                lit(rule.last_resort).alias("last_resort"),
            )
            for rule in build_rules()
        ]
    )
    empty_rules = F.slice(rules, 1, 0)

    def apply_rule(state: Column, rule: Column) -> Column:
        matches = regexp_like(state["rest"], rule["pattern"]) & ~(
            rule["last_resort"] & (size(state["rules"]) > 0)
        )
        rest = regexp_replace(state["rest"], rule["pattern"], lit(f" {_GAP}")).alias(
            "rest"
        )
        return when(
            matches, struct(rest, concat(state["rules"], array(rule)).alias("rules"))
        ).otherwise(state)

    initial_state = struct(sequence.alias("rest"), empty_rules.alias("rules"))
    return when(
        sequence.rlike(r"\w"), aggregate(rules, initial_state, apply_rule)["rules"]
    ).otherwise(empty_rules)
