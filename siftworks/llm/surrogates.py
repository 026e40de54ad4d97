"""Pseudonymization of PII with synthetic values of the same type, using only DataFrame operations.

Each surrogate is derived from a keyed hash of the normalized entity, so it is consistent across documents and
formatting variants and cannot be computed without the key. Surrogates are format-preserving: digits remain
digits, letters keep their script and case, separators are unchanged, card and account numbers have correct check
digits, and addresses are valid. A given name maps to another of the same gender and script, and a surname keeps
its gendered suffix.

Distinct entities never share a surrogate. Given names are permuted. For other kinds, a candidate is rejected and
regenerated if it collides with another entity's surrogate or with a real value anywhere in the corpus.
"""

from __future__ import annotations

import hashlib
import hmac
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from siftworks.errors import InputError
from siftworks.llm import entities
from siftworks.llm.columns import literal
from siftworks.llm.entities import GIVEN_NAME, GIVEN_NAMES, Names
from siftworks.operators.frames import materialize_counted, union_all
from siftworks.operators.lookups import join_lookup
from siftworks.session import materialize

SPANS = "array<struct<kind: string, start: bigint, length: int>>"

# Pairs of character class and replacement alphabet. The first matching class is used.
_ALPHABETS = (
    (r"\p{N}", "0123456789"),
    ("[aeiouà-æè-ïò-öø-ü]", "aeiou"),
    ("[аеёиоуыэюя]", "аеиоуя"),
    (r"\p{IsCyrillic}", "бвгдзклмнпрстфхчш"),
    ("[αάεέηήιίοόυύωώ]", "αεηιουω"),
    (r"\p{IsGreek}", "βγδζθκλμνπρτφχ"),
    (r"\p{L}", "bcdfghjklmnprstvwz"),
)
# After this many consecutive collisions, treat the format as exhausted and allow one more character.
_TRIES_PER_LENGTH = 4
_ENTITY = ["kind", "entity"]


def replace_entities(
    docs: DataFrame,
    key: str,
    *,
    names: Names = GIVEN_NAMES,
    spans_column: str | None = "entities",
) -> DataFrame:
    """Replace entities in the ``text`` column with surrogates, preserving all rows and columns of ``docs``.

    Detects email addresses; phone, card, bank account and identity numbers; IP and MAC addresses; passwords and
    keys; the given names in ``names``; and surnames. ``spans_column`` is added or overwritten with the kind,
    zero-based start and length of each surrogate in the new text. Original values are not returned.

    Texts without entities, including null and empty texts, pass through with no spans and are not shuffled.
    Duplicate rows produce identical texts, no id column is required, other columns may have any name, and empty
    input returns no rows. The query plan contains a digest of ``key``, so treat plans and event logs as secrets.
    """
    if not key or any(len(set(group)) < 2 for group in names.values()):
        raise InputError(
            "Surrogates need a key, and at least two given names in each group."
        )
    docs = docs.drop(spans_column) if spans_column else docs
    has_pii = entities.has_entities(F.col("text"), names)
    mentions = materialize(_extract_mentions(docs.filter(has_pii), names))
    surrogates = assign_surrogates(
        mentions.filter(F.col("kind") != GIVEN_NAME.name), key
    )
    joined = join_lookup(mentions, surrogates, _ENTITY, "left")
    permuted = F.try_element_at(
        literal(_build_name_permutation(names, key), "map<string, string>"),
        F.col("entity"),
    )
    pseudonymized = _reassemble(
        joined.withColumn(
            "replacement", _match_format(F.coalesce("surrogate", permuted))
        )
    )
    if not spans_column:
        return docs.filter(~has_pii).union(pseudonymized.select("row.*"))
    unchanged = docs.filter(~has_pii).withColumn(spans_column, F.array().cast(SPANS))
    return unchanged.union(pseudonymized.select("row.*", "spans"))


def assign_surrogates(mentions: DataFrame, key: str) -> DataFrame:
    """Assign a unique surrogate to each distinct entity in ``mentions`` (kind, entity, kept_end).

    Each iteration generates a candidate for every pending entity. Real values and previously assigned surrogates
    take precedence, and collisions between candidates are resolved in favor of the smallest entity.
    """
    pending = materialize(mentions.select(*_ENTITY, "kept_end").distinct())
    reserved = [pending.withColumn("surrogate", F.col("entity"))]
    assigned = []
    collision_window = Window.partitionBy("kind", "surrogate").orderBy(
        "is_proposal", "entity"
    )
    for attempt in count():
        candidates = _propose_surrogates(pending, key, attempt).withColumn(
            "is_proposal", F.lit(True)
        )
        combined = candidates.unionByName(
            union_all(reserved).withColumn("is_proposal", F.lit(False))
        )
        ranked = combined.withColumn(
            "wins", F.row_number().over(collision_window) == 1
        ).filter("is_proposal")
        ranked, metrics = materialize_counted(
            ranked, refused=F.count_if(~F.col("wins"))
        )
        assigned.append(ranked.filter("wins").select(*_ENTITY, "kept_end", "surrogate"))
        if not metrics["refused"]:
            return union_all(assigned).drop("kept_end")
        reserved.append(assigned[-1])
        pending = ranked.filter(~F.col("wins")).select(*_ENTITY, "kept_end")


def _extract_mentions(docs: DataFrame, names: Names) -> DataFrame:
    """Return one row per mention, along with the text preceding it.

    A document's first mention also carries the source row, with ``text`` set to the text after the last mention.
    """
    rows = docs.select(
        F.struct("*").alias("row"),
        entities.mention_pattern(F.col("text"), names).alias("pattern"),
    )
    parsed = rows.select(
        "row",
        F.split("row.text", F.col("pattern")).alias("gaps"),
        F.regexp_extract_all("row.text", F.col("pattern"), 0).alias("found"),
    )
    row_with_trailing_text = F.col("row").withField("text", F.element_at("gaps", -1))

    def make_segment(index: Column) -> Column:
        gap = F.when(index < F.size("found"), F.get("gaps", index))
        mention = F.get("found", index)
        row = F.when(index == 0, row_with_trailing_text)
        return F.struct(
            index.alias("place"),
            gap.alias("gap"),
            mention.alias("mention"),
            row.alias("row"),
        )

    indices = F.sequence(F.lit(0), F.greatest(F.size("found") - 1, F.lit(0)))
    # The generated id distinguishes duplicate rows. It is nondeterministic until the caller checkpoints the result.
    with_ids = parsed.select(
        F.monotonically_increasing_id().alias("number"),
        F.transform(indices, make_segment).alias("pieces"),
    )
    segments = with_ids.select("number", F.inline_outer("pieces"))
    classified = segments.withColumn(
        "facts", entities.classify_mention(F.col("mention"), names)
    ).select("*", "facts.*")
    value = F.substr("mention", F.length("cue") + 1)
    entity = F.array_join(F.regexp_extract_all(value, F.col("significant"), 0), "")
    return classified.select(
        *(
            "number",
            "place",
            "gap",
            "row",
            "kind",
            "cue",
            "significant",
            "is_cased",
            "kept_end",
        ),
        value.alias("value"),
        F.when(F.col("is_cased"), entity).otherwise(F.lower(entity)).alias("entity"),
    )


def _reassemble(mentions: DataFrame) -> DataFrame:
    segment = F.concat("gap", "cue", "replacement")
    end = F.sum(F.length(segment)).over(Window.partitionBy("number").orderBy("place"))
    length = F.length("replacement")
    span = F.when(
        segment.isNotNull(),
        F.struct("kind", (end - length).alias("start"), length.alias("length")),
    )
    segments = mentions.select(
        "number", "place", "row", segment.alias("piece"), span.alias("span")
    )
    documents = segments.groupBy("number").agg(
        F.any_value("row", True).alias("row"),
        F.sort_array(F.collect_list(F.struct("place", "piece", "span"))).alias(
            "pieces"
        ),
    )
    text = F.concat(F.array_join("pieces.piece", ""), "row.text")
    return documents.select(
        F.col("row").withField("text", text).alias("row"),
        F.array_compact("pieces.span").alias("spans"),
    )


def _build_name_permutation(names: Names, key: str) -> dict[str, str]:
    """Build a keyed cyclic permutation of each name group. A name in several groups is assigned to the first."""
    permutation: dict[str, str] = {}
    for group in names.values():
        unmapped = {name.lower() for name in group} - permutation.keys()
        cycle = sorted(
            unmapped,
            key=lambda name: hmac.digest(key.encode(), name.encode(), "sha256"),
        )
        permutation |= zip(cycle, cycle[1:] + cycle[:1])
    return permutation


def _characters(text: Column | str) -> Column:
    return F.regexp_extract_all(text, F.lit("(?s)."), 0)


def _match_case(original: Column, character: Column) -> Column:
    return F.when(original != F.lower(original), F.upper(character)).otherwise(
        character
    )


def _draw(index: Column, n_choices: Column) -> Column:
    return F.pmod(F.xxhash64("seed", index), n_choices).cast("int")


def _propose_surrogates(pending: DataFrame, key: str, attempt: int) -> DataFrame:
    secret = F.lit(hashlib.sha256(key.encode()).hexdigest())
    digest = F.sha2(F.concat_ws(":", secret, F.lit(attempt), *_ENTITY), 256)
    extra_length = attempt // _TRIES_PER_LENGTH
    suffix = F.regexp_substr("entity", F.concat(F.lit("(?:"), "kept_end", F.lit(")$")))
    seeded = pending.withColumns(
        {
            "seed": F.sha2(F.concat(secret, digest), 256),
            "end": F.coalesce(suffix, F.lit("")),
        }
    )
    stem = F.left("entity", F.length("entity") - F.length("end"))
    padded = F.concat(
        F.repeat(F.regexp_extract("entity", r"[\p{L}\p{N}]", 0), extra_length), stem
    )
    scrambled = seeded.withColumn("scrambled", F.concat(_scramble(padded), "end"))
    kind = F.col("kind")
    surrogate = (
        F.when(kind == "ipv4", _generate_ip_address(keep_lengths=not extra_length))
        .when(kind == "card", _generate_card_number())
        .when(kind == "iban", _generate_iban())
        .otherwise(F.col("scrambled"))
    )
    return scrambled.select(*pending.columns, surrogate.alias("surrogate"))


def _scramble(text: Column) -> Column:
    """Replace each letter and digit with one from the same alphabet; hexadecimal values stay hexadecimal."""
    is_hexadecimal = F.col("kind").isin("ipv6", "mac_address") | F.col("entity").rlike(
        r"^(?=.*\d)\p{XDigit}+$"
    )

    def replace_character(character: Column, index: Column) -> Column:
        lowercase = F.lower(character)
        hex_alphabet = F.when(is_hexadecimal & (lowercase >= "a"), "abcdef")
        alphabet = reduce(
            lambda acc, rule: acc.when(lowercase.rlike(rule[0]), rule[1]),
            _ALPHABETS,
            hex_alphabet,
        )
        sampled = F.transform(
            F.array(alphabet),
            lambda s: F.substr(s, _draw(index, F.length(s)) + 1, F.lit(1)),
        )
        return F.coalesce(
            F.transform(sampled, lambda new_char: _match_case(character, new_char))[0],
            character,
        )

    return F.array_join(F.transform(_characters(text), replace_character), "")


def _generate_ip_address(keep_lengths: bool) -> Column:
    def generate_octet(original: Column, index: Column) -> Column:
        if not keep_lengths:
            return 1 + _draw(index, F.lit(254))
        low, high = (
            F.element_at(F.lit(bounds), F.length(original))
            for bounds in ([1, 10, 100], [9, 99, 254])
        )
        return low + _draw(index, high - low + 1)

    return F.array_join(
        F.transform(F.split("entity", r"\."), generate_octet).cast("array<string>"), "."
    )


def _generate_card_number() -> Column:
    """Generate a card number from the original first digit (the network), scrambled digits and a Luhn check digit."""
    payload = F.concat(
        F.left("entity", F.lit(1)),
        F.substr("scrambled", F.lit(2), F.length("scrambled") - 2),
    )

    def weight_digit(digit: Column, index: Column) -> Column:
        return (
            F.when(index % 2 == 0, F.translate(digit, "0123456789", "0246813579"))
            .otherwise(digit)
            .cast("int")
        )

    total = F.aggregate(
        F.transform(_characters(F.reverse(payload)), weight_digit),
        F.lit(0),
        lambda acc, x: acc + x,
    )
    return F.concat(payload, F.pmod(-total, F.lit(10)).cast("string"))


def _generate_iban() -> Column:
    """Generate an IBAN from the original country code, ISO 13616 check digits and a scrambled bank and account."""
    country = F.left("entity", F.lit(2))
    account = F.substr("scrambled", F.lit(5))

    def update_mod97(remainder: Column, character: Column) -> Column:
        return (
            F.concat(remainder.cast("string"), F.conv(character, 36, 10)).cast("int")
            % 97
        )

    remainder = F.aggregate(
        _characters(F.concat(account, country, F.lit("00"))), F.lit(0), update_mod97
    )
    return F.concat(country, F.lpad((98 - remainder).cast("string"), 2, "0"), account)


def _match_format(surrogate: Column) -> Column:
    """Apply the separators and letter case of the mention's value to the surrogate."""
    original_chars = F.regexp_extract_all("value", F.col("significant"), 0)
    cased_chars = F.zip_with(original_chars, _characters(surrogate), _match_case)
    cased_chars = F.when(F.col("is_cased"), _characters(surrogate)).otherwise(
        cased_chars
    )
    separators = F.split("value", F.col("significant"))
    return F.array_join(
        F.zip_with(
            separators, cased_chars, lambda sep, char: F.concat_ws("", sep, char)
        ),
        "",
    )
