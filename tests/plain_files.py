"""Slow, character-by-character reference parsers for source files, used to verify the Spark readers."""

import re

from cityclimate.schemas import COORDINATE_HEADERS, RAW_HEADERS

HEADER = ",".join(RAW_HEADERS.values())


def decode(data: bytes) -> tuple[str | None, str | None]:
    for encoding in ("utf-8", "gb18030"):
        try:
            return encoding, data.decode(encoding).removeprefix("\ufeff")
        except UnicodeDecodeError:
            continue
    return None, None


def split_csv(text: str) -> list[list[str]] | None:
    """Parse CSV text into records, skipping empty lines. Return None on an unterminated quote."""
    records, fields, state = [], [], "line start"
    for token in re.findall(r"\r\n|.", text, re.DOTALL) + ["\n"]:
        if state == "quoted":
            state, fields[-1] = (
                ("after quote", fields[-1])
                if token == '"'
                else (state, fields[-1] + token)
            )
        elif token in ("\n", "\r\n"):
            records += [fields] if fields else []
            fields, state = [], "line start"
        elif token == ",":
            fields = (fields or [""]) + [""]
            state = "cell start"
        else:
            fields = fields or [""]
            opens_quote = token == '"' and state != "plain"
            fields[-1] += "" if opens_quote and state != "after quote" else token
            state = "quoted" if opens_quote else "plain"
    return None if state == "quoted" else records


def _map_record_to_columns(
    header: list[str], record: list[str], column_headers: dict[str, str]
) -> dict:
    values_by_header = dict(reversed(list(zip(header, record + [""] * len(header)))))
    return {
        column: values_by_header.get(header_name) or None
        for column, header_name in column_headers.items()
    }


def read_station_file(path: str, data: bytes) -> tuple[tuple, list[dict]]:
    """Parse a station file and return its audit record and raw rows."""
    encoding, text = decode(data)
    records = split_csv(text) if encoding else None
    if not re.fullmatch(r"[^/]+/[^/]+\.csv", path):
        status = "ignored"
    elif not encoding:
        status = "undecodable"
    elif records == []:
        status = "empty"
    elif records is None or max(map(len, records)) > len(records[0]):
        status = "malformed"
    else:
        header, *lines = records
        num_missing_columns = sum(
            header_name not in header for header_name in RAW_HEADERS.values()
        )
        source_metadata = {"file_path": path, "city_raw": path.split("/")[0]}
        rows = [
            source_metadata | _map_record_to_columns(header, line, RAW_HEADERS)
            for line in lines
        ]
        return (
            path,
            "loaded",
            encoding,
            ",".join(header),
            num_missing_columns,
            len(rows),
        ), rows
    return (path, status, None, None, None, 0), []


def read_station_rows(files: dict[str, bytes]) -> list[dict]:
    """Return the raw rows of all station files, ordered by path and position in the file."""
    return [
        row for path in sorted(files) for row in read_station_file(path, files[path])[1]
    ]


def read_lookup_rows(files: dict[str, bytes], file_name: str) -> list[dict]:
    """Return the rows of all lookup files named ``file_name``, ordered by path and position in the file."""
    columns = {
        "city.txt": ["city_code", "city_name", "province_code"],
        "province.txt": ["province_code", "province_name", "extra"],
    }
    rows = []
    for path in sorted(path for path in files if path.endswith(f"/{file_name}")):
        text = decode(files[path])[1]
        if file_name in columns:
            header, column_headers = columns[file_name], dict(
                zip(columns[file_name], columns[file_name])
            )
            lines = [line.split("\t") for line in re.split(r"\r?\n", text) if line]
        else:
            (_, _, header, *lines), column_headers = split_csv(text), COORDINATE_HEADERS
        rows += [
            {"file_path": path, "line_no": line_no}
            | _map_record_to_columns(header, line, column_headers)
            for line_no, line in enumerate(lines)
        ]
    return rows
