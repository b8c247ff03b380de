"""Finding and masking personal data in texts, with built-in column functions only.

Regular expressions propose spans, checksums and digit rules confirm them, and
words close by raise the score of kinds that a pattern alone cannot settle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.sources.tables import read_table

SPANS_TYPE = "array<struct<kind:string,start:int,end:int,score:double>>"

#: Luhn: from the right, every second digit counts double, less 9 if above 9.
LUHN = """aggregate(sequence(1, length({d})), 0, (total, i) -> total +
    if(i % 2 = 1, int(substr({d}, -i, 1)), int(substr('0246813579', int(substr({d}, -i, 1)) + 1, 1)))) % 10 = 0"""

#: Account numbers: first four characters last, letters as 10 to 35, the whole number is 1 modulo 97.
MOD97 = """aggregate(split(concat(substr({d}, 5), substr({d}, 1, 4)), ''), 0, (rest, c) ->
    if(c = '', rest, if(c between '0' and '9', rest * 10 + int(c), rest * 100 + ascii(c) - 55) % 97)) = 1"""


@dataclass(frozen=True)
class Kind:
    """One kind of personal data.

    ``pattern`` proposes matches (leftmost, non-overlapping); ``valid`` is a SQL
    condition on the matched text ``found``. The score is ``score``, plus 0.4
    when a word of ``context`` stands in the 40 characters before; spans that
    score under 0.5 are dropped.

    Quantifiers are possessive and a match may only begin where the one before
    it ended or where no longer one could, so that scanning stays linear on
    texts without spaces.
    """

    name: str
    pattern: str
    valid: str
    score: float = 1.0
    context: str = ""
    needs: str = "digit"


BASE_KINDS = (
    Kind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "true",
        needs="at",
    ),
    Kind(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        "forall(split(found, '[.]'), p -> length(ltrim('0', p)) <= 3 and int(concat('0', right(p, 3))) <= 255)",
    ),
    Kind(
        "card",
        r"[0-9](?:[\x20-]?[0-9])++",
        f"length(translate(found, ' -', '')) between 13 and 19 and {LUHN.format(d="translate(found, ' -', '')")}",
    ),
    Kind(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        "length(translate(found, '+ ().-', '')) between 9 and 15",
    ),
)

MORE_KINDS = (
    Kind(
        "iban",
        r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]){11,30}(?![A-Za-z0-9])",
        MOD97.format(d="translate(found, ' ', '')"),
    ),
    Kind(
        "local_phone",
        r"(?<![0-9+.-])\(?[0-9]{3,4}\)?[\x20-][0-9]{3}[\x20-]?[0-9]{3,4}(?![0-9.-])",
        "true",
        score=0.3,
        context=r"\b(?:phone|call|tel|mobile|fax|telefon|anruf|téléphone|appel|teléfono|llama)",
    ),
)


def _sql_text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _spans(kind: Kind, text: str) -> Column:
    """The confirmed spans of one kind. Lengths of the matches and of the
    stretches between them give the positions, in code points."""
    pattern = _sql_text(kind.pattern)
    placed = f"""aggregate(
        zip_with(split({text}, {pattern}, -1), regexp_extract_all({text}, {pattern}, 0),
                 (gap, found) -> struct(length(gap) as gap, found)),
        named_struct('at', 0, 'spans', cast(array() as array<struct<start:int,end:int,found:string>>)),
        (so_far, x) -> if(x.found is null, so_far, named_struct(
            'at', so_far.at + x.gap + length(x.found),
            'spans', array_append(so_far.spans, named_struct(
                'start', so_far.at + x.gap, 'end', so_far.at + x.gap + length(x.found), 'found', x.found)))),
        so_far -> so_far.spans)"""
    score = f"{kind.score}D"
    if kind.context:
        before = f"substr({text}, greatest(x.start - 39, 1), least(x.start, 40))"
        score = f"{kind.score}D + if(rlike(lower({before}), {_sql_text(kind.context)}), 0.4D, 0D)"
    valid = kind.valid.replace("found", "x.found")
    return F.expr(f"""filter(transform(filter({placed}, x -> {valid}),
        x -> named_struct('kind', '{kind.name}', 'start', x.start, 'end', x.end, 'score', {score})),
        x -> x.score >= 0.5)""")


def find_pii(docs: DataFrame, text: str = "text", into: str = "pii", kinds: tuple[Kind, ...] = BASE_KINDS + MORE_KINDS) -> DataFrame:
    """Add the column ``into``: an array of ``(kind, start, end, score)``, in the
    order of ``kinds`` and then of the text, in code points, end exclusive.

    Whole texts are searched. NULL and empty texts have no spans; a column
    named as ``into`` is replaced, all others pass through; repeated rows are
    treated one by one. There is no shuffle.
    """
    none = F.expr(f"cast(array() as {SPANS_TYPE})")
    has = {"digit": F.col(text).rlike("[0-9]"), "at": F.contains(F.col(text), F.lit("@"))}
    quoted = f"`{text}`"
    found = [F.when(has[k.needs], _spans(k, quoted)).otherwise(none) for k in kinds]
    return docs.withColumn(into, F.coalesce(F.concat(*found), none))


def mask_pii(docs: DataFrame, text: str = "text") -> DataFrame:
    """Replace every span of personal data in ``text`` by its kind in square
    brackets, such as ``[EMAIL]``; overlapping spans become one mask, named by
    the first. ``n_chars`` is brought up to date where it exists. Rows,
    other columns and texts without personal data stay as they are.
    """
    spans, column = "__pii_spans", f"`{text}`"
    found = find_pii(docs, text, spans)
    pieces = f"""aggregate(array_sort({spans}, (x, y) -> if(x.start != y.start, x.start - y.start, y.end - x.end)),
        named_struct('at', 0, 'parts', cast(array() as array<string>)),
        (so_far, x) -> if(x.start < so_far.at,
            named_struct('at', greatest(so_far.at, x.end), 'parts', so_far.parts),
            named_struct('at', x.end, 'parts', concat(so_far.parts, array(
                substr({column}, so_far.at + 1, x.start - so_far.at), concat('[', upper(x.kind), ']'))))),
        so_far -> concat(array_join(so_far.parts, ''), substr({column}, so_far.at + 1)))"""
    masked = found.withColumn(text, F.when(F.size(spans) > 0, F.expr(pieces)).otherwise(F.col(text))).drop(spans)
    if "n_chars" in docs.columns:
        was = docs.schema["n_chars"].dataType
        masked = masked.withColumn("n_chars", F.when(F.col(text).isNull(), F.col("n_chars")).otherwise(F.length(text)).cast(was))
    return masked


def _listed(kinds: tuple[Kind, ...] | None) -> Column:
    kept = "pii" if kinds is None else f"filter(pii, x -> x.kind in ({', '.join(repr(k.name) for k in kinds)}))"
    return F.expr(f"array_join(transform({kept}, x -> concat_ws(':', x.kind, x.start, x.end)), ',')")


def personal_data_report(spark: SparkSession, base: str) -> DataFrame:
    """Per document, how much personal data of each base kind its text holds, a
    fingerprint of those spans, and all spans as ``kind:start:end``."""
    found = find_pii(read_table(spark, base, "documents").select("doc_id", "text")).select("doc_id", "pii")
    count = lambda kind: F.expr(f"size(filter(pii, x -> x.kind = '{kind}'))").cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id",
        *(count(k.name) for k in BASE_KINDS),
        F.sha2(_listed(BASE_KINDS), 256).alias("base_sha256"),
        _listed(None).alias("spans"),
    )
