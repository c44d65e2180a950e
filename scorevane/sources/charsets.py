"""Detect the charset of raw binary documents from their content and decode them."""

import codecs

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorevane.functions.sql import literal, evaluate_once

# As in browsers, only this many leading bytes are scanned for a charset declaration.
DECLARATION_BYTES = 1024

# Byte-order marks (longest first), then the prefixes of a UTF-16 XML declaration without a BOM.
BYTE_SIGNATURES = {
    "FFFE0000": "utf-32",
    "0000FEFF": "utf-32",
    "EFBBBF": "utf-8",
    "FFFE": "utf-16",
    "FEFF": "utf-16",
    "3C003F00": "utf-16le",
    "003C003F": "utf-16be",
}
# Aliases of common charsets. UTF-16 labels map to UTF-8, since a declaration readable as ASCII can't be in UTF-16.
CHARSET_ALIASES = {
    **dict.fromkeys(("utf8", "utf-16", "utf-16le", "utf-16be"), "utf-8"),
    **dict.fromkeys(("cp1251", "win-1251", "x-cp1251"), "windows-1251"),
    **dict.fromkeys(
        ("ascii", "us-ascii", "latin1", "iso-8859-1", "cp1252"), "windows-1252"
    ),
    "koi8": "koi8-r",
    "cp866": "ibm866",
}

_CHARSET_LABEL = r"""\s*=\s*["']?\s*([\w.:-]+)"""
_XML_DECLARATION = rf"\A\s*<\?xml\s[^>]*?\bencoding{_CHARSET_LABEL}"
_META_TAG = rf"<meta[\s/][^>]*?\bcharset{_CHARSET_LABEL}"
# Meta tags inside comments or CDATA sections don't count as declarations.
_COMMENT_OR_CDATA = r"(?s)<!--.*?(?:-->|\z)|<!\[cdata\[.*?(?:]]>|\z)"


def detect_charset(data: str) -> str:
    """Build a SQL expression for a document's charset: from its BOM, else XML declaration or meta tag, else UTF-8."""
    prefix = f"lower(decode(substr({data}, 1, {DECLARATION_BYTES}), 'ISO-8859-1'))"
    text_by_pattern = {
        _XML_DECLARATION: prefix,
        _META_TAG: f"regexp_replace({prefix}, {literal(_COMMENT_OR_CDATA)}, '')",
    }
    labels = ", ".join(
        f"get(regexp_extract_all({text}, {literal(pattern)}), 0)"
        for pattern, text in text_by_pattern.items()
    )
    aliases = f"map_from_arrays({literal(CHARSET_ALIASES)}, {literal(CHARSET_ALIASES.values())})"
    declared_charset = f"transform(array(coalesce({labels}, 'utf-8')), l -> coalesce(try_element_at({aliases}, l), l))[0]"
    signature_cases = " ".join(
        f"WHEN startswith({data}, X'{signature}') THEN '{name}'"
        for signature, name in BYTE_SIGNATURES.items()
    )
    return f"CASE {signature_cases} WHEN {data} IS NOT NULL THEN {declared_charset} END"


def _single_byte_decoding_table(charset: str) -> str | None:
    """Return the byte-to-character table, or None if the charset is not a single-byte extension of ASCII."""
    decoding_table = "".join(
        codecs.getincrementaldecoder(charset)("replace").decode(bytes([byte]))
        for byte in range(256)
    )
    return (
        decoding_table
        if len(decoding_table) == 256
        and decoding_table[:128].encode() == bytes(range(128))
        else None
    )


def is_line_splittable(charset: str) -> bool:
    """Return whether ``decode_line_expr`` supports the charset: UTF-8 or a single-byte extension of ASCII."""
    return (
        codecs.lookup(charset).name == "utf-8"
        or _single_byte_decoding_table(charset) is not None
    )


def decode_line_expr(data: str, charset: str) -> str:
    """Build a SQL expression that decodes a line in the JVM, yielding null if its bytes are invalid in ``charset``."""
    if not is_line_splittable(charset):
        raise ValueError(
            f"Only UTF-8 and single-byte character sets can be read line by line, not {charset}."
        )
    if (decoding_table := _single_byte_decoding_table(charset)) is None:
        return f"try_validate_utf8(string({data}))"
    latin1_chars = bytes(range(128, 256)).decode("latin-1")
    text_expr = f"translate(decode(binary({data}), 'ISO-8859-1'), {literal(latin1_chars)}, {literal(decoding_table[128:])})"
    invalid_byte_checks = (
        f"contains(binary({data}), X'{byte:02X}')"
        for byte in range(256)
        if decoding_table[byte] == "\ufffd"
    )
    return f"IF({' OR '.join(invalid_byte_checks) or 'false'}, NULL, {text_expr})"


def _transcode_to_utf8(
    data: bytes | None, charset: str | None
) -> tuple[bytes | None, str | None]:
    try:
        return data and data.decode(charset).encode(), None
    except LookupError:
        return None, "unknown_charset"
    except UnicodeError:
        return None, "undecodable"


def decode_documents(documents: DataFrame) -> DataFrame:
    """Decode the binary ``body``, adding ``charset``, ``parsed`` (the text) and ``problem`` (the failure reason).

    Decoding is strict, with no guessing or replacement: invalid bytes make a document undecodable. Any BOM is
    stripped. A null body yields a null ``charset`` and ``problem``. UTF-8 is decoded in the JVM rather than the UDF.
    """

    @F.arrow_udf("data BINARY, problem STRING")
    def transcode(bodies: pa.Array, charsets: pa.Array) -> pa.Array:
        results = list(
            map(_transcode_to_utf8, bodies.to_pylist(), charsets.to_pylist())
        )
        return pa.array(
            results, pa.struct({"data": pa.binary(), "problem": pa.string()})
        )

    with_charset = documents.selectExpr(
        "*", f"{evaluate_once(detect_charset('body'))} AS charset"
    )
    transcoded = with_charset.withColumn(
        "recoded", transcode(F.expr("IF(charset = 'utf-8', NULL, body)"), "charset")
    )
    utf8_expr = "IF(charset = 'utf-8', IF(startswith(body, X'EFBBBF'), substr(body, 4), body), recoded.data)"
    decoded = transcoded.selectExpr(
        "*", f"{evaluate_once(f'try_validate_utf8(string({utf8_expr}))')} AS parsed"
    )
    problem_expr = "IF(parsed IS NULL AND body IS NOT NULL, coalesce(recoded.problem, 'undecodable'), NULL) AS problem"
    return decoded.selectExpr("* EXCEPT (recoded)", problem_expr)
