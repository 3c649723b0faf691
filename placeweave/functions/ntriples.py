"""Column expressions that parse and print N-Triples statements.

A line is parsed with one anchored Java regular expression.  ``regexp_replace``
rewrites a matching line into its seven term slots joined by a control
character, so each line is matched once; a line that does not match comes back
unchanged, which is how invalid lines are told apart.  Everything stays inside
whole-stage code generation: no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Term grammar, after the W3C N-Triples recommendation.
_UCHAR = r"\\u[0-9A-Fa-f]{4}|\\U[0-9A-Fa-f]{8}"
_IRI = r"<(?:[^<>\"{}|^`\\\x00-\x20]|" + _UCHAR + r")*+>"
_BNODE = r"_:[^\x00-\x20<>\"]*[^\x00-\x20<>\".]"
_ECHAR = r"\\[tbnrf\"'\\]"
_LITERAL = r"\"(?:[^\"\\\n\r]|" + _ECHAR + "|" + _UCHAR + r")*+\""
_LANG = r"@[A-Za-z]+(?:-[A-Za-z0-9]+)*"

# Groups: 1 subject, 2 predicate, 3 object IRI, 4 object blank node,
# 5 quoted literal, 6 ^^<datatype>, 7 @language.  Delimiters stay inside the
# groups so an empty group means "absent".
STATEMENT_PATTERN = (
    r"^\s*(" + _IRI + "|" + _BNODE + r")\s*(" + _IRI + r")\s*"
    r"(?:(" + _IRI + ")|(" + _BNODE + ")|(" + _LITERAL + r")(?:(\^\^" + _IRI + ")|(" + _LANG + r"))?)"
    r"\s*\.\s*(?:#(?s:.*))?\z"
)
# A line that is only white space or a comment carries no statement.
SKIPPABLE_PATTERN = r"^\s*(?:#(?s:.*))?\z"

_SEP = "\u0001"
_MARK = "\u0000"
# The literal goes last so that split(limit=7) keeps any separator it contains.
_REPLACEMENT = _MARK + _SEP.join(["$1", "$2", "$3", "$4", "$6", "$7", "$5"])


def unescape_literal(lex: Column) -> Column:
    """Decode the escapes of an N-Triples literal's lexical form.

    Lines without a backslash are returned as they are.  Others go through
    the JSON string decoder after the two N-Triples escapes JSON lacks are
    rewritten: ``\\'`` and ``\\UXXXXXXXX`` (as a UTF-16 surrogate pair).
    Escaped backslashes become ``\\u005C`` first, so that every backslash left
    starts an escape.
    """
    paired = F.replace(lex, F.lit("\\\\"), F.lit("\\u005C"))
    quote_fixed = F.replace(paired, F.lit("\\'"), F.lit("'"))
    bmp_fixed = F.regexp_replace(quote_fixed, r"\\U0000([0-9A-Fa-f]{4})", r"\\u$1")
    astral = F.regexp_extract_all(bmp_fixed, F.lit(r"\\U([0-9A-Fa-f]{8})"), 1)

    def surrogate(acc: Column, code: Column) -> Column:
        cp = F.conv(code, 16, 10).cast("long") - F.lit(0x10000)
        high = F.lpad(F.hex(F.lit(0xD800) + F.shiftright(cp, 10)), 4, "0")
        low = F.lpad(F.hex(F.lit(0xDC00) + cp.bitwiseAND(F.lit(0x3FF))), 4, "0")
        return F.replace(acc, F.concat(F.lit("\\U"), code), F.concat(F.lit("\\u"), high, F.lit("\\u"), low))

    json_ready = F.aggregate(astral, bmp_fixed, surrogate)
    decoded = F.from_json(
        F.concat(F.lit('{"v":"'), json_ready, F.lit('"}')),
        "v string",
        {"allowUnquotedControlChars": "true"},
    ).getField("v")
    return F.when(F.instr(lex, "\\") == 0, lex).otherwise(decoded)


def rewrite_statement(line: Column) -> Column:
    """The line with its seven term slots joined by a control character,
    behind a marker; a line that is not a statement comes back unchanged."""
    return F.regexp_replace(line, STATEMENT_PATTERN, _REPLACEMENT)


def split_terms(rewritten: Column, line: Column) -> Column:
    """The seven term slots from :func:`rewrite_statement`, or NULL when the
    line did not match (a matching line always changes: it gains the
    marker)."""
    return F.when(rewritten != line, F.split(F.substring(rewritten, 2, 1 << 30), _SEP, 7))


def statement_terms(line: Column) -> Column:
    """The seven raw term slots of a valid statement as an array, else NULL.

    Slots: subject, predicate, object IRI, object blank node, ``^^<datatype>``,
    ``@language``, quoted literal (delimiters kept, empty when absent).  For
    bulk parsing, stage :func:`rewrite_statement` in its own projection and
    then apply :func:`split_terms` and :func:`terms_to_triple` to attributes:
    Spark then matches each line once instead of once per use.
    """
    return split_terms(rewrite_statement(line), line)


def terms_to_triple(terms: Column) -> Column:
    """A struct of the six triple columns from :func:`statement_terms`.

    Fields: ``subject`` and ``predicate`` (IRIs without brackets, blank nodes
    as ``_:label``), ``object`` (IRI, ``_:label`` or decoded lexical form),
    ``object_kind`` (``iri``, ``bnode`` or ``literal``), ``datatype`` and
    ``lang`` (as written, else NULL).
    """
    subj, pred, o_iri, o_bnode, dtype, lang, lit = (F.get(terms, i) for i in range(7))
    subject = F.when(subj.startswith("<"), _between(subj, 1, 1)).otherwise(subj)
    kind = F.when(F.length(o_iri) > 0, F.lit("iri")).when(F.length(o_bnode) > 0, F.lit("bnode")).otherwise(F.lit("literal"))
    obj = (
        F.when(F.length(o_iri) > 0, _between(o_iri, 1, 1))
        .when(F.length(o_bnode) > 0, o_bnode)
        .otherwise(unescape_literal(_between(lit, 1, 1)))
    )
    return F.struct(
        subject.alias("subject"),
        _between(pred, 1, 1).alias("predicate"),
        obj.alias("object"),
        kind.alias("object_kind"),
        F.when(F.length(dtype) > 0, _between(dtype, 3, 1)).alias("datatype"),
        F.when(F.length(lang) > 0, _between(lang, 1, 0)).alias("lang"),
    )


def parse_statement(line: Column) -> Column:
    """Parse one line into the struct of :func:`terms_to_triple`, or NULL.

    Convenient for small inputs; bulk parsing should stage
    :func:`statement_terms` first (see ``sources.ntriples.parse_lines``).
    """
    terms = statement_terms(line)
    return F.when(terms.isNotNull(), terms_to_triple(terms))


def _between(c: Column, head: int, tail: int) -> Column:
    """Drop ``head`` leading and ``tail`` trailing characters of ``c``."""
    return F.substring(c, F.lit(head + 1), F.length(c) - F.lit(head + tail))


def is_skippable(line: Column) -> Column:
    """True for empty, white-space-only and comment-only lines."""
    return line.rlike(SKIPPABLE_PATTERN)


def escape_literal(value: Column) -> Column:
    """Escape a lexical form for an N-Triples literal (\\\\, \\", LF, CR, TAB)."""
    out = F.replace(value, F.lit("\\"), F.lit("\\\\"))
    for raw, esc in (('"', '\\"'), ("\n", "\\n"), ("\r", "\\r"), ("\t", "\\t")):
        out = F.replace(out, F.lit(raw), F.lit(esc))
    return out


def format_statement(
    subject: Column,
    predicate: Column,
    obj: Column,
    object_kind: Column,
    datatype: Column,
    lang: Column,
    keep_datatypes: bool = True,
) -> Column:
    """Print a triple as one N-Triples line ``<s> <p> o .``."""

    def node(term: Column) -> Column:
        return F.when(term.startswith("_:"), term).otherwise(F.concat(F.lit("<"), term, F.lit(">")))

    suffix = F.when(lang.isNotNull(), F.concat(F.lit("@"), lang))
    if keep_datatypes:
        suffix = suffix.when(datatype.isNotNull(), F.concat(F.lit("^^<"), datatype, F.lit(">")))
    literal = F.concat(F.lit('"'), escape_literal(obj), F.lit('"'), F.coalesce(suffix, F.lit("")))
    rendered = (
        F.when(object_kind == "iri", F.concat(F.lit("<"), obj, F.lit(">")))
        .when(object_kind == "bnode", obj)
        .otherwise(literal)
    )
    return F.concat_ws(" ", node(subject), F.concat(F.lit("<"), predicate, F.lit(">")), rendered, F.lit("."))
