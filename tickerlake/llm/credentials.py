"""Secrets in texts, strong ones alone and weak ones by what stands near them.

Assigned passwords and tokens, cloud access identifiers and long hexadecimal
keys are reported wherever they stand. A mere mixed string of letters and
digits is a weak candidate: it is reported only if both an access identifier
and an endpoint lie within its scope, as in a pasted set of credentials. The
parts of a text are sorted by place, and each weak one meets the nearest parts
before and after it, so no pairs are formed. All of it is built-in column
expressions without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerlake.llm.arrays import let, running

# Kind, pattern, group to measure, its least length; in the order of reports.
STRONG = [
    (
        "assign",
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    ("access", r"AKIA[A-Z0-9]+", 0, 18),
    ("hex", r"[0-9a-f]{16,}", 0, 16),
]
WEAK = r"\b(?=[A-Za-z+/_-]*[0-9])(?=[0-9+/_-]*[A-Za-z])[A-Za-z0-9+/_-]{12,}\b"
IDENTIFIER = r"\b(?i:access_?key_?id|client_?id|account|user_?name|user|login)\b[\"']?\x20*[:=]\x20*\S+|AKIA[A-Z0-9]{14,}"
ENDPOINT = r"\b[a-z][a-z0-9+]{1,9}://[^\s\"'<>]+|\b\d{1,3}(?:\.\d{1,3}){3}(?::\d+)?\b"

SPANS = "array<struct<start: int, rank: int, kind: string, stop: int>>"


def spans_of(text: Column, rank: int, kind: str, pattern: str, group: int = 0, least: int = 0) -> Column:
    """Leftmost matches that do not overlap, less those whose ``group`` is too short.

    Places count code points, ``stop`` excluded.
    """
    none = F.array().cast(SPANS)
    sized = F.arrays_zip(
        F.transform(F.split(text, pattern), F.length).alias("gap"),
        F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.length).alias("size"),
        F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(group)), F.length).alias("held"),
    )
    # The text after the last match has no size.
    matches = F.filter(sized, lambda m: m["size"].isNotNull())

    def place(found: Column) -> Column:
        stops = running(F.transform(found, lambda m: m["gap"] + m["size"]), lambda a, b: a + b)
        spans = F.transform(
            F.arrays_zip(stops.alias("stop"), found.alias("m")),
            lambda s: F.struct(
                (s["stop"] - s["m"]["size"]).alias("start"),
                F.lit(rank).alias("rank"),
                F.lit(kind).alias("kind"),
                s["stop"].alias("stop"),
                s["m"]["held"].alias("held"),
            ),
        )
        return F.transform(
            F.filter(spans, lambda s: s["held"] >= least),
            lambda s: F.struct(s["start"].alias("start"), s["rank"].alias("rank"), s["kind"].alias("kind"), s["stop"].alias("stop")),
        ).cast(SPANS)

    return F.when(text.rlike(pattern), let(matches, place)).otherwise(none)


def linked(text: Column, strong: Column, scope: int) -> Column:
    """Weak candidates outside strong spans with an identifier and an endpoint near."""
    roles = F.flatten(
        F.array(
            spans_of(text, 0, "weak", WEAK),
            spans_of(text, 1, "identifier", IDENTIFIER),
            spans_of(text, 2, "endpoint", ENDPOINT),
            F.transform(
                strong,
                lambda s: F.struct(s["start"].alias("start"), F.lit(3).alias("rank"), F.lit("strong").alias("kind"), s["stop"].alias("stop")),
            ).cast(SPANS),
        )
    )
    far = 1 << 30

    def before(parts: Column, rank: int) -> Column:
        """Per part, the last place that parts of ``rank`` reach up to it."""
        return running(F.transform(parts, lambda p: F.when(p["rank"] == rank, p["stop"]).otherwise(-far)), F.greatest)

    def after(parts: Column, rank: int) -> Column:
        """Per part, the first place where a part of ``rank`` starts from it on."""
        starts = F.transform(F.reverse(parts), lambda p: F.when(p["rank"] == rank, p["start"]).otherwise(2 * (far - 1)))
        return F.reverse(running(starts, F.least))

    def meet(parts: Column) -> Column:
        facts = F.arrays_zip(
            parts.alias("p"),
            *[f(parts, rank).alias(f"{f.__name__}{rank}") for rank in (1, 2, 3) for f in (before, after)],
        )

        def near(x: Column, rank: int, distance: int) -> Column:
            return (x[f"before{rank}"] > x["p"]["start"] - distance) | (x[f"after{rank}"] < x["p"]["stop"] + distance)

        found = F.filter(
            facts, lambda x: (x["p"]["rank"] == 0) & near(x, 1, scope) & near(x, 2, scope) & ~near(x, 3, 0)
        )
        return F.transform(
            found,
            lambda x: F.struct(
                x["p"]["start"].alias("start"), F.lit(len(STRONG)).alias("rank"), F.lit("linked").alias("kind"), x["p"]["stop"].alias("stop")
            ),
        ).cast(SPANS)

    # Scarcer parts are looked for first; most texts end here.
    possible = text.rlike(IDENTIFIER) & text.rlike(ENDPOINT)
    return F.when(possible, let(F.sort_array(roles), meet)).otherwise(F.array().cast(SPANS))


def find_secrets(docs: DataFrame, scope: int = 200) -> DataFrame:
    """``doc_id`` and ``spans`` of each document, sorted by start and kind.

    ``rank`` numbers the kinds: ``assign``, ``access``, ``hex`` and ``linked``,
    weak candidates with an identifier and an endpoint within ``scope``
    characters. Spans of different kinds may overlap. Null and empty texts have
    none; repeated rows are judged one by one; other columns are not read.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    strong = F.sort_array(F.concat(*[spans_of(text, rank, *rule) for rank, rule in enumerate(STRONG)]))
    return docs.select(
        "doc_id",
        let(strong, lambda s: F.sort_array(F.concat(s, linked(text, s, scope)))).alias("spans"),
    )


def mask_secrets(docs: DataFrame, mask: str = "[secret]", scope: int = 200) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mask``.

    Overlapping spans get one mask. Texts without secrets, null ones included,
    and all other columns stay as they are.
    """
    text = F.col("text")
    strong = F.sort_array(F.concat(*[spans_of(text, rank, *rule) for rank, rule in enumerate(STRONG)]))
    spans = let(strong, lambda s: F.sort_array(F.concat(s, linked(text, s, scope))))

    def rebuilt(found: Column) -> Column:
        reach = running(F.transform(found, lambda s: s["stop"]), F.greatest)

        def pieces(reach: Column) -> Column:
            # What lies between the spans so far and the next one, then a mask.
            kept = F.transform(
                found,
                lambda s, at: F.when(
                    (at == 0) | (F.get(reach, at - 1) < s["start"]),
                    F.concat(
                        F.substring(text, F.coalesce(F.get(reach, at - 1), F.lit(0)) + 1, s["start"] - F.coalesce(F.get(reach, at - 1), F.lit(0))),
                        F.lit(mask),
                    ),
                ).otherwise(""),
            )
            return F.concat(F.array_join(kept, ""), F.substring(text, F.element_at(reach, -1) + 1, F.length(text)))

        return let(reach, pieces)

    changed = let(spans, lambda found: F.when(F.size(found) > 0, rebuilt(found)).otherwise(text))
    return docs.withColumn("text", F.when(text.isNull(), text).otherwise(changed))
