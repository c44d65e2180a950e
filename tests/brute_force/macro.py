"""Reference implementations of the macroeconomic feed jobs, processing one document at a time."""

import io
import json
import re
import zipfile
from collections import defaultdict
from datetime import date, datetime
from html.parser import HTMLParser
from statistics import fmean
from xml.etree import ElementTree

DAILY_FEEDS = {
    "overnight_rate": ("ruonia_avg_month_pct", ["ruonia", "руония"]),
    "interbank_rate": ("mosprime_month_last", ["знач", "став"]),
    "reserves": ("cb_reserves", ["резерв", "млрд", "знач"]),
}
STATISTICS_FEEDS = {
    "trade": {"trade_export": ["экспорт"], "trade_import": ["импорт"]},
    "unemployment": {"unemp_rate": ["безработиц"]},
    "income": {"real_income_index": ["реальные доходы", "индекс реальных"]},
    "production": {"ipi_index": ["индекс промышленного", "ипп"]},
}
PMI_KEYWORDS = {
    "pmi_manuf": ["manufactur", "производств"],
    "pmi_services": ["services", "услуг"],
}


def parse_number(text: str | None) -> float | None:
    text = "".join((text or "").split()).replace(",", ".")
    return float(text) if re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", text) else None


def parse_date(
    text: str | None, formats=("%d.%m.%Y", "%Y-%m-%d", "%m.%Y", "%Y-%m")
) -> date | None:
    for fmt in formats:
        try:
            parsed = datetime.strptime(text or "", fmt)
        except ValueError:
            continue
        if parsed.strftime(fmt) == text:
            return parsed.date()
    return None


class HtmlTableParser(HTMLParser):
    def __init__(self, body: str | None):
        super().__init__()
        self.grids, self.text = [], ""
        self.feed(body or "")

    def handle_starttag(self, tag, attrs):
        if tag == "table":
            self.grids.append([])
        elif tag == "tr":
            self.grids[-1].append([])
        elif tag in ("td", "th"):
            self.text = ""

    def handle_data(self, data):
        self.text += data

    def handle_endtag(self, tag):
        if tag in ("td", "th"):
            self.grids[-1][-1].append(" ".join(self.text.split()))


def headed(table: list, keywords: list[str]) -> list[int]:
    return [
        index
        for index, text in enumerate(table[0])
        if any(keyword in text.lower() for keyword in keywords)
    ]


def extract_observations(
    table: list, date_column: int, value_column: int
) -> list[tuple[date, float]]:
    complete_rows = [
        row for row in table[1:] if len(row) > max(date_column, value_column)
    ]
    pairs = [
        (parse_date(row[date_column]), parse_number(row[value_column]))
        for row in complete_rows
    ]
    return [pair for pair in pairs if None not in pair]


def html_table_cells(documents):
    for doc in documents:
        if doc["feed"] in ("fx_daily", "index_history", "money_supply"):
            continue
        for table_no, table in enumerate(HtmlTableParser(doc["body"]).grids, 1):
            for row_no, row in enumerate(table, 1):
                for col_no, text in enumerate(row, 1):
                    parsed = {
                        "cell_text": text,
                        "cell_number": parse_number(text),
                        "cell_date": parse_date(text),
                    }
                    yield doc | {
                        "table_no": table_no,
                        "row_no": row_no,
                        "col_no": col_no,
                    } | parsed


def daily_series_monthly(documents):
    for doc in documents:
        if doc["feed"] not in DAILY_FEEDS or not (
            tables := HtmlTableParser(doc["body"]).grids
        ):
            continue
        series, keywords = DAILY_FEEDS[doc["feed"]]
        matching_tables = [
            t
            for t in tables
            if headed(t, ["дата"]) and headed(t, keywords) and doc["feed"] != "reserves"
        ]
        table = (matching_tables or tables)[0]
        values_by_month = defaultdict(list)
        columns = min(headed(table, ["ата", "date"]), default=0), min(
            headed(table, keywords), default=len(table[0]) - 1
        )
        for day, number in sorted(
            extract_observations(table, *columns), key=lambda pair: pair[0]
        ):
            values_by_month[day.replace(day=1)].append(number)
        for month, numbers in values_by_month.items():
            value = fmean(numbers) if doc["feed"] == "overnight_rate" else numbers[-1]
            yield doc | {
                "month": month,
                "series": series,
                "value": value if doc["feed"] == "reserves" else round(value, 4),
            }


def statistics_monthly(documents):
    for doc in documents:
        keywords_by_series = STATISTICS_FEEDS.get(doc["feed"])
        for table in HtmlTableParser(doc["body"]).grids if keywords_by_series else []:
            if all(
                headed(table, keywords) for keywords in keywords_by_series.values()
            ) and any(r and parse_date(r[0]) for r in table[1:]):
                for series, keywords in keywords_by_series.items():
                    value_by_month = {
                        day.replace(day=1): n
                        for day, n in extract_observations(
                            table, 0, headed(table, keywords)[0]
                        )
                    }
                    yield from (
                        doc | {"series": series, "month": m, "value": n}
                        for m, n in value_by_month.items()
                    )
                break


def pmi_monthly(documents):
    for doc in documents:
        values_by_month = defaultdict(lambda: dict.fromkeys(PMI_KEYWORDS))
        for table in HtmlTableParser(doc["body"]).grids if doc["feed"] == "pmi" else []:
            for row in table[1:] if headed(table, ["pmi", "деловой активност"]) else []:
                for series, keywords in PMI_KEYWORDS.items():
                    for column in headed(table, keywords):
                        for day, number in extract_observations([[], row], 0, column):
                            values_by_month[day.replace(day=1)][series] = number
        yield from (
            doc | {"month": month} | values for month, values in values_by_month.items()
        )


def sort_by_fetch_time(documents):
    return sorted(documents, key=lambda doc: (doc["fetched_at"], doc["document_id"]))


def fx_daily_rates(documents):
    rows_by_date = {}
    for doc in sort_by_fetch_time(
        doc for doc in documents if doc["feed"] == "fx_daily" and doc["request_date"]
    ):
        try:
            entries = [
                {"CharCode": "", "Nominal": "1", "Value": "0"}
                | {field.tag: field.text or "" for field in entry}
                for entry in ElementTree.fromstring(
                    (doc["body"] or "").replace(",", ".")
                )
            ]
            quotes = [
                (e["CharCode"].strip(), float(e["Value"]), float(e["Nominal"]))
                for e in entries
            ]
        except (ElementTree.ParseError, ValueError):
            continue
        if rates := {code: price / units for code, price, units in quotes if units}:
            rows_by_date[doc["request_date"]] = [
                doc | {"code": code, "rate": rate} for code, rate in rates.items()
            ]
    return [row for rows in rows_by_date.values() for row in rows]


def fx_monthly_wide(documents):
    rows_by_month = defaultdict(list)
    for row in fx_daily_rates(documents):
        rows_by_month[row["request_date"].replace(day=1)].append(row)
    for month, rows in rows_by_month.items():
        rates = {
            code: [r["rate"] for r in rows if r["code"] == code]
            for code in ("USD", "EUR", "CNY")
        }
        means = {
            f"{code.lower()}_avg_month_cbr": round(fmean(r), 6) if r else None
            for code, r in rates.items()
        }
        yield {"month": month, "n_days": len({r["request_date"] for r in rows})} | means


def index_cursor_walk(documents):
    index_docs = sorted(
        (doc for doc in documents if doc["feed"] == "index_history"),
        key=lambda doc: doc["document_id"],
    )
    pages = {(doc["batch_id"], doc["seq_no"]): doc for doc in index_docs}

    def paginate(batch_id, offset):
        try:
            blocks = json.loads(pages[batch_id, offset]["body"])
        except (KeyError, TypeError, ValueError):
            return
        records = {
            key: [dict(zip(block["columns"], row)) for row in block["data"]]
            for key, block in blocks.items()
        }
        for position, row in enumerate(records["history"], 1):
            day = parse_date(row["TRADEDATE"], ["%Y-%m-%d"])
            close = parse_number(str(row["CLOSE"]))
            if day and close is not None:
                yield pages[batch_id, offset] | {
                    "position": position,
                    "trade_date": day,
                    "close": close,
                }
        for cursor in (
            records.get("history.cursor", [])[:1] if records["history"] else []
        ):
            if offset < cursor["RANGE_TO"] + 1 < cursor["TOTAL"]:
                yield from paginate(batch_id, cursor["RANGE_TO"] + 1)

    return [
        row
        for batch_id in {batch_id for batch_id, _ in pages}
        for row in paginate(batch_id, 0)
    ]


def workbook_cells(documents):
    for doc in documents:
        try:
            archive = zipfile.ZipFile(io.BytesIO(doc["workbook"] or b""))
            parts = {
                name: ElementTree.fromstring(archive.read(name))
                for name in archive.namelist()
            }
            sheets = parts["xl/workbook.xml"].findall(".//{*}sheet")
        except (zipfile.BadZipFile, KeyError):
            continue
        shared_strings = [
            "".join(item.itertext()) for item in parts.get("xl/sharedStrings.xml", [])
        ]
        for sheet_no, sheet in enumerate(sheets, 1):
            (rel,) = (
                rel
                for rel in parts["xl/_rels/workbook.xml.rels"]
                if rel.get("Id") in sheet.attrib.values()
            )
            for cell in parts["xl/" + rel.get("Target")].findall(".//{*}c"):
                raw_value = "".join(cell.itertext())
                cell_type = cell.get("t")
                address = cell.get("r")
                text = shared_strings[int(raw_value)] if cell_type == "s" else raw_value
                position = {
                    "sheet_no": sheet_no,
                    "row_no": int(address[1:]),
                    "col_no": ord(address[0]) - 64,
                }
                if text:
                    value = {
                        "cell_text": text if cell_type else None,
                        "cell_number": None if cell_type else float(text),
                    }
                    yield doc | position | value | {"sheet_name": sheet.get("name")}


def money_supply_monthly(documents):
    sheets, months_by_batch = defaultdict(dict), {}
    for cell in workbook_cells(
        doc for doc in documents if doc["feed"] == "money_supply"
    ):
        sheets[
            cell["seq_no"] is None,
            cell["seq_no"],
            cell["document_id"],
            cell["sheet_no"],
        ][cell["row_no"], cell["col_no"]] = cell
    for _, cells in sorted(sheets.items()):
        header = {
            col: (cell["cell_text"] or "").strip().lower()
            for (row, col), cell in cells.items()
            if row == 1
        }
        value_column = min(
            (col for col, text in header.items() if "м2" in text or text == "m2"),
            default=None,
        )
        date_column = min(
            (
                col
                for col, text in header.items()
                if re.search("дата|period|месяц|month|год|year", text)
            ),
            default=1,
        )
        row_by_month = {}
        for (row, col), cell in sorted(cells.items()):
            day = parse_date(
                (cells.get((row, date_column), {}).get("cell_text") or "").strip()
            )
            number = (
                parse_number(cell["cell_text"])
                if cell["cell_number"] is None
                else cell["cell_number"]
            )
            if row > 1 and col == value_column and day and number is not None:
                row_by_month[day.replace(day=1)] = cell | {
                    "month": day.replace(day=1),
                    "m2": number,
                }
        if row_by_month:
            months_by_batch.setdefault(cell["batch_id"], row_by_month)
    return [
        row
        for row_by_month in months_by_batch.values()
        for row in row_by_month.values()
    ]


def macro_month_table(documents):
    versions = [*daily_series_monthly(documents), *statistics_monthly(documents)]
    versions += [
        row | {"series": name, "value": row[name]}
        for row in pmi_monthly(documents)
        for name in PMI_KEYWORDS
    ]
    versions += [
        row | {"series": "m2", "value": row["m2"]}
        for row in money_supply_monthly(documents)
    ]
    values = [
        (row["month"], row["series"], row["value"])
        for row in sort_by_fetch_time(versions)
    ]
    closes = sorted(
        sort_by_fetch_time(index_cursor_walk(documents)),
        key=lambda row: row["trade_date"],
    )
    values += [
        (row["trade_date"].replace(day=1), "imoex_month_close", row["close"])
        for row in closes
    ]
    values += [
        (row["month"], name, row[name])
        for row in fx_monthly_wide(documents)
        for name in row
        if "_avg" in name
    ]
    row_by_month = defaultdict(lambda: defaultdict(lambda: None))
    for month, series, value in values:
        if value is not None:
            row_by_month[month].update({"month": month, series: value})
    return row_by_month.values()
