"""Spark regex patterns for detecting personally identifiable information (PII).

All quantifiers are bounded, so matching runs in linear time on any input.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import groupby
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

Names = Mapping[str, Sequence[str]]

# Common given names that are not also ordinary words, by script and gender. Pass a larger list for real corpora.
GIVEN_NAMES: Names = {
    "latin female": """Alice Amanda Anna Barbara Camille Carmen Catherine Claire Claudia Elena Elizabeth Emily Emma
        Francesca Giulia Hannah Helga Ingrid Isabel Jane Jennifer Jessica Julia Laura Linda Lucia Margaret Maria
        Marie Mary Monika Nicole Olivia Patricia Rachel Sabine Sarah Sophie Susan Ursula""".split(),
    "latin male": """Andrew Antonio Brian Carlos Charles Daniel David Diego Edward Francesco George Giovanni Hans
        Henry Jacques James Javier John Joseph Juan Kevin Klaus Luigi Marco Matthew Michael Miguel Nicolas Pablo
        Paul Pedro Peter Philippe Pierre Richard Robert Stefan Thomas William Wolfgang""".split(),
    "cyrillic female": "Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна Юлия".split(),
    "cyrillic male": "Александр Алексей Андрей Дмитрий Иван Максим Михаил Николай Павел Сергей".split(),
    "greek female": "Αγγελική Δήμητρα Ελένη Κατερίνα Μαρία".split(),
    "greek male": "Γιάννης Γιώργος Δημήτρης Κώστας Νίκος".split(),
}

# Honorifics that precede a surname.
_TITLE = r"(?:Mr|Mrs|Ms|Dr|Prof|Mme|Mlle|Sr|Sra|Sig)\.?|Herr|Frau|Monsieur|Madame|Señora?|Signora?|г-н|г-жа"
# Letters of the Latin, Greek and Cyrillic scripts.
_LETTERS = "A-Za-zÀ-ÖØ-öø-ɏΆΈ-ώЀ-ӿ"
_NAME = rf"[{_LETTERS}&&\p{{Lu}}][{_LETTERS}&&\p{{Ll}}]{{1,40}}"
_SURNAME = rf"(?:O'|Mc|Mac)?{_NAME}(?:-{_NAME})?"
_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_HEX_PAIR = r"\p{XDigit}{2}"
_HEX_GROUP = r"\p{XDigit}{1,4}"
_START = "(?<![A-Za-z0-9])"
_END = "(?![A-Za-z0-9])"
_NAME_START = r"(?<!\p{L})"
_NAME_END = r"(?![\p{L}\p{N}])"
# Lookahead for the start of a name or title. Excluding common characters is faster than a Unicode property check.
_CAPITAL = "(?=[^a-z ])"


@dataclass(frozen=True)
class EntityType:
    """Regex patterns and normalization settings for one entity type.

    A mention consists of a ``cue`` prefix, which is preserved, and a ``value``, which is replaced. Two values
    are the same entity if their ``significant`` characters match, ignoring case unless ``is_cased`` is set.
    ``kept_end`` matches the suffix of those characters that a surrogate preserves. ``sign`` is a cheap
    prefilter pattern that matches within every mention.
    """

    name: str
    value: str
    cue: str = ""
    significant: str = "(?s)."
    is_cased: bool = False
    kept_end: str = ""
    sign: str = "[0-9]"


# Listed in order of match precedence.
PATTERN_ENTITY_TYPES = (
    EntityType(
        "secret",
        r"""[^\s"']{5,1023}[\p{L}\p{N}]""",
        cue=r"""(?i:password|passwd|secret|token|api[_-]?key)["']? ?(?:=|:(?= ?\S{0,64}\d)) ?["']?""",
        is_cased=True,
        sign="[=:]",
    ),
    EntityType(
        "access_key",
        "[A-Za-z0-9]{16,255}",
        cue="AKIA|ASIA",
        is_cased=True,
        sign="A[KS]IA",
    ),
    EntityType(
        "access_key",
        "[A-Za-z0-9]{16,255}",
        cue="gh[pousr]_|sk-|[rs]k_(?:live|test)_",
        is_cased=True,
        sign="[_-][A-Za-z0-9]{16}",
    ),
    EntityType(
        "access_key",
        r"[\w.~+/-]{23,4095}[A-Za-z0-9]",
        cue="Bearer ",
        is_cased=True,
        sign="Bearer ",
    ),
    EntityType(
        "email",
        rf"[{_LETTERS}\d][{_LETTERS}\d._%+-]{{0,127}}+@(?:[{_LETTERS}\d-]{{1,63}}\.){{1,8}}[{_LETTERS}]{{2,24}}",
        kept_end=r"\.[^.]+",
        sign="@",
    ),
    EntityType(
        "ipv6",
        rf"(?:{_HEX_GROUP}(?::{_HEX_GROUP}){{6}}|(?:{_HEX_GROUP}:){{0,5}}(?::{_HEX_GROUP}){{1,6}})"
        r"(?!:{0,2}\p{Alnum}|\.\d)",
        # Require a letter or a fourth colon to distinguish an address from a slice such as 2000::2.
        cue=r"(?=[\d:]{0,38}[A-Fa-f]|(?:\d{0,4}:){4}\d)[23Ff]\p{XDigit}{3}:",
        significant=r"\p{XDigit}",
        sign="[=:]",
    ),
    EntityType(
        "mac_address",
        rf"(?<!\b{_HEX_PAIR}[:-]){_HEX_PAIR}(?:(?::{_HEX_PAIR}){{5}}|(?:-{_HEX_PAIR}){{5}})(?![:-]?\p{{Alnum}})",
        significant=r"\p{XDigit}",
        sign=f"[:-]{_HEX_PAIR}[:-]",
    ),
    EntityType("ipv4", rf"(?<!\d\.){_OCTET}(?:\.{_OCTET}){{3}}(?!\.?\d)"),
    EntityType(
        "card",
        rf"\d{{4}}(?:\d{{11,12}}|(?:[ -]\d{{4}}){{3}}|[ -]\d{{6}}[ -]\d{{5}}){_END}",
        significant=r"\d",
    ),
    EntityType("national_id", r"\d{3}-\d{2}-\d{4}(?!-?\d)", significant=r"\d"),
    EntityType(
        "phone",
        r"(?:\(\d{3}\)[ .-]?|\d{3}[.-])\d{3}[ .-]\d{4}(?!\d)",
        cue=r"\+\d{1,3}[ .-]?|",
        significant=r"\d",
    ),
    EntityType(
        "phone",
        r"(?:\(\d{1,4}\)|\d)(?:[ .-]?\d){6,12}(?!\d)",
        cue=r"\+\d{1,3}[ .-]|\+\d",
        significant=r"\d",
    ),
    EntityType(
        "iban",
        rf"[A-Z]{{2}}\d\d ?[A-Z\d]{{4}}(?: ?\d{{4}}){{2,6}}(?: ?\d{{1,3}})?{_END}",
        significant=r"\S",
    ),
)
GIVEN_NAME = EntityType("given_name", "")
# Preserve gendered surname suffixes in Russian, Polish, Czech and Greek.
SURNAME = EntityType(
    "surname", "", kept_end="(?<=..)(?:ова|ева|ина|ая|ов|ев|ин|ий|ska|ski|ová|ος|ης|ου)"
)


def has_entities(text: Column, names: Names) -> Column:
    """Return whether ``text`` mentions any entity (false for null), prefiltering each type by its ``sign``."""
    name_re = rf"{_CAPITAL}{_START}{_NAME_START}(?:(?:{_build_name_pattern(names)}){_NAME_END}|(?:{_TITLE}) {_SURNAME})"
    prefilters = dict.fromkeys(entity_type.sign for entity_type in PATTERN_ENTITY_TYPES)
    patterns = {
        p: _build_entity_pattern([t for t in PATTERN_ENTITY_TYPES if t.sign == p])
        for p in prefilters
    }
    checks = [
        text.rlike(prefilter) & text.rlike(f"{_START}(?:{pattern})")
        for prefilter, pattern in patterns.items()
    ]
    return F.coalesce(reduce(or_, checks) | text.rlike(name_re), F.lit(False))


def mention_pattern(text: Column, names: Names) -> Column:
    """Build a per-row regex that matches all entity mentions in ``text``.

    Once a surname is detected after a given name or a title, it is matched anywhere in the same text.
    """
    given_name_re = _build_name_pattern(names)
    full_name_re = rf"{_CAPITAL}{_NAME_START}(?:(?:{given_name_re}|{_TITLE}) ){{1,4}}({_SURNAME}){_NAME_END}"
    surnames = F.array_distinct(F.regexp_extract_all(text, F.lit(full_name_re), 1))
    # Sort descending so that a hyphenated surname is tried before its first component.
    name_alternation = F.concat_ws(
        "|", F.sort_array(surnames, asc=False), F.lit(given_name_re)
    )
    prefix = f"{_START}(?:{_build_entity_pattern(PATTERN_ENTITY_TYPES)}|{_CAPITAL}{_NAME_START}(?:"
    return F.concat(F.lit(prefix), name_alternation, F.lit(f"){_NAME_END})"))


def classify_mention(mention: Column, names: Names) -> Column:
    """Return a struct with the mention's entity type, its cue prefix, and the settings for that type."""

    def build_struct(entity_type: EntityType, cue: Column) -> Column:
        settings = [
            F.lit(getattr(entity_type, name)).alias(name)
            for name in ("significant", "is_cased", "kept_end")
        ]
        return F.struct(
            F.lit(entity_type.name).alias("kind"), cue.alias("cue"), *settings
        )

    is_given_name = mention.rlike(f"^(?:{_build_name_pattern(names)})$")
    result = F.when(is_given_name, build_struct(GIVEN_NAME, F.lit("")))
    for entity_type in PATTERN_ENTITY_TYPES:
        pattern = f"^({entity_type.cue})(?:{entity_type.value})$"
        result = result.when(
            mention.rlike(pattern),
            build_struct(entity_type, F.regexp_extract(mention, pattern, 1)),
        )
    return result.when(mention.isNotNull(), build_struct(SURNAME, F.lit("")))


def _build_entity_pattern(entity_types: Sequence[EntityType]) -> str:
    return "|".join(f"(?:{t.cue}){t.value}" if t.cue else t.value for t in entity_types)


def _build_name_pattern(names: Names) -> str:
    """Build a regex alternation of the names, grouped by first letter to limit backtracking."""
    all_names = sorted({name for group in names.values() for name in group})
    suffixes = {
        initial: [re.escape(n[1:]) for n in group]
        for initial, group in groupby(all_names, lambda n: n[0])
    }
    return (
        "|".join(
            f"{re.escape(initial)}(?:{'|'.join(group)})"
            for initial, group in suffixes.items()
        )
        or "(?!)"
    )
