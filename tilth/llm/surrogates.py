"""Replacing personal data with keyed, realistic surrogates, in DataFrame functions alone.

Throughout a corpus, all mentions of an entity get the same surrogate and different entities get
different ones, so the text keeps its coreference. Only texts with a mention are stored or shuffled.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tilth.llm import lookalikes
from tilth.llm.columns import columns_except, text_column
from tilth.llm.entities import (
    ALL_GIVEN_NAMES,
    normalize_mention,
    contains_pii,
    classify_mention,
    build_mention_pattern,
)
from tilth.operators.joins import lookup_join
from tilth.sources.scratch import materialize

_RESULT_COLUMNS = ("text", "n_replaced", "kinds")


def replace_personal_data(
    docs: DataFrame, key: bytes, max_attempts: int = 8
) -> DataFrame:
    """Rewrite ``text``, and add ``n_replaced`` mentions and their sorted distinct ``kinds``.

    ``entities`` says what is found. A surrogate has the script, length, case and grouping of its
    mention, and valid check digits. A given name becomes another of the same gender, and a surname
    keeps its gendered ending. Keep ``key`` secret: with it, a guess can be tested.

    Null, empty and clean texts come back as they are, with 0 and no kinds. Whole texts are
    searched, and repeated rows are each rewritten alike. Other columns are kept and may hold
    anything, but those with the two new names are replaced.
    """
    kept = columns_except(docs, *_RESULT_COLUMNS)
    stand_ins = [f"kept_{n}" for n in range(len(kept))]
    rows = docs.select(*kept, text_column()).toDF(*stand_ins, "text")
    text = F.col("text")
    flagged = materialize(
        rows.filter(contains_pii(text))
        .withColumn("pattern", build_mention_pattern(text))
        .select(
            *stand_ins,
            F.monotonically_increasing_id().alias("row"),
            F.split(text, F.col("pattern")).alias("gaps"),
            F.regexp_extract_all(text, F.col("pattern"), 0).alias("mentions"),
        )
    )
    mention = F.col("mention")
    kind = F.col("kind")
    surrogate = F.col("surrogate")
    mentions = materialize(
        flagged.select("row", F.posexplode("mentions").alias("place", "mention"))
        .withColumn("kind", classify_mention(mention))
        .withColumn("entity", normalize_mention(mention, kind))
    )
    surrogates = assign_surrogates(mentions, key, max_attempts)
    spelled = F.when(
        F.col("is_lookalike"), lookalikes.match_mention_format(mention, kind, surrogate)
    )
    edit = F.struct("place", "kind", F.coalesce(spelled, surrogate).alias("text"))
    edits = lookup_join(mentions, surrogates, ["kind", "entity"]).groupBy("row")
    edits = edits.agg(F.sort_array(F.collect_list(edit)).alias("edits"))
    pieces = F.zip_with(
        "gaps", "edits.text", lambda gap, new: F.concat_ws("", gap, new)
    )
    edited = flagged.join(edits, "row", "left").withColumn(
        "edits", F.coalesce("edits", F.array())
    )
    rewritten = edited.select(
        *stand_ins,
        F.array_join(pieces, ""),
        F.size("edits"),
        F.sort_array(F.array_distinct("edits.kind")),
    )
    clean = rows.filter(~contains_pii(text)).select(
        "*", F.lit(0), F.array().cast("array<string>")
    )
    return clean.union(rewritten).toDF(*docs.select(*kept).columns, *_RESULT_COLUMNS)


def assign_surrogates(
    entities: DataFrame, key: bytes, max_attempts: int = 8
) -> DataFrame:
    """Give each distinct (kind, entity) a ``surrogate`` that no other has.

    A proposal is refused if it is a real entity of the corpus, a known given name or already
    taken; of equal proposals the least entity's stands. The refused draw again. Where a format has
    no room left after ``max_attempts``, the surrogate is a tagged digest and ``is_lookalike`` is
    false. Given names need no check, being permuted among themselves.
    """
    kind, entity = F.col("kind"), F.col("entity")
    entities = materialize(entities.select("kind", "entity").distinct())
    given = entities.filter(kind == "given_name")
    pending = entities.filter(kind != "given_name")
    assigned = [
        given.withColumn("surrogate", lookalikes.surrogate_given_name(key, entity))
    ]
    taken = pending.select(entity.alias("surrogate"))
    claims = Window.partitionBy("surrogate").orderBy(entity.asc_nulls_first(), kind)
    stands = (F.row_number().over(claims) == 1) & ~F.col("surrogate").isin(
        ALL_GIVEN_NAMES
    )
    for attempt in range(max_attempts):
        if not pending.count():
            break
        rivals = _propose_surrogates(pending, key, attempt).unionByName(
            taken, allowMissingColumns=True
        )
        judged = materialize(
            rivals.withColumn("stands", stands).filter(entity.isNotNull())
        )
        assigned.append(judged.filter("stands").drop("stands"))
        taken = taken.union(assigned[-1].select("surrogate"))
        pending = judged.filter("NOT stands").select("kind", "entity")
    digest = F.left(lookalikes.hmac_sha256(key, entity), F.lit(32))
    tagged = pending.select("*", F.format_string("[%s-%s]", kind, digest), F.lit(False))
    return (
        reduce(DataFrame.union, assigned)
        .withColumn("is_lookalike", F.lit(True))
        .union(tagged)
    )


def _propose_surrogates(entities: DataFrame, key: bytes, attempt: int) -> DataFrame:
    """One draw of a surrogate per entity. Names that differ only in ending get the same stem."""
    kind, entity, core, seed = map(F.col, ("kind", "entity", "core", "seed"))
    head, tail, drawn = map(F.col, ("head", "tail", "drawn"))
    core_length = F.length(entity) - F.length(head) - F.length(tail)
    surrogate = (
        F.when(kind == "ipv4", lookalikes.surrogate_ipv4(entity, seed))
        .when(kind == "card", lookalikes.with_luhn_digit(drawn))
        .when(kind == "iban", lookalikes.with_iban_check_digits(drawn))
        .otherwise(drawn)
    )
    message = F.concat_ws(":", kind, F.lit(str(attempt)), head, core)
    return (
        entities.withColumns(
            dict(
                zip(
                    ("head", "tail"), lookalikes.extract_preserved_affixes(entity, kind)
                )
            )
        )
        .withColumn("core", F.substring(entity, F.length(head) + 1, core_length))
        # As a generator, the seed is computed once per entity instead of once per character.
        .withColumn("seed", F.explode(F.array(lookalikes.hmac_sha256(key, message))))
        .withColumn(
            "drawn", F.concat(head, lookalikes.scramble_characters(core, seed), tail)
        )
        .select("kind", "entity", surrogate.alias("surrogate"))
    )
