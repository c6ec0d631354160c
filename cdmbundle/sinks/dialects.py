"""The two pipe-delimited text dialects of a submission bundle.

Both separate fields with ``|``, put every field in double quotes and write
NULL as ``""``. They differ in how a quote inside a value is escaped, whether
outer white space is kept, and how timestamps print:

* the **table dialect** (table files): a quote becomes ``\\"``, a backslash is
  doubled, outer white space is trimmed and timestamps print as
  ``yyyy-MM-dd HH:mm:ss`` with the fraction of a second cut;
* the **report dialect** (``MANIFEST.csv``, ``DATA_COUNTS.csv``): a quote is
  doubled, backslashes and outer spaces are kept and timestamps print as
  ``yyyy-MM-dd``.

Both map onto options of Spark's own CSV writer and reader, so encoding runs
inside the JVM, one task per partition.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Iterable


@dataclass(frozen=True)
class Dialect:
    name: str
    escape: str
    trim: bool
    timestamp_format: str
    date_format: str = "yyyy-MM-dd"
    sep: str = "|"
    quote: str = '"'

    def writer_options(self) -> dict[str, str]:
        trim = "true" if self.trim else "false"
        return {
            "sep": self.sep,
            "quote": self.quote,
            "escape": self.escape,
            "quoteAll": "true",
            "escapeQuotes": "true",
            "nullValue": "",
            "ignoreLeadingWhiteSpace": trim,
            "ignoreTrailingWhiteSpace": trim,
            "timestampFormat": self.timestamp_format,
            "timestampNTZFormat": self.timestamp_format,
            "dateFormat": self.date_format,
            "lineSep": "\n",
            "encoding": "UTF-8",
        }

    def reader_options(self) -> dict[str, str]:
        """Options that read this dialect back; quoted line breaks stay in one record."""
        return {
            "sep": self.sep,
            "quote": self.quote,
            "escape": self.escape,
            "multiLine": "true",
            # Without an explicit separator the reader rewrites a carriage
            # return inside a quoted value as a line feed.
            "lineSep": "\n",
            "ignoreLeadingWhiteSpace": "false",
            "ignoreTrailingWhiteSpace": "false",
            "timestampFormat": self.timestamp_format,
            "timestampNTZFormat": self.timestamp_format,
            "dateFormat": self.date_format,
            "encoding": "UTF-8",
        }

    def quote_field(self, text: str) -> str:
        if self.escape == self.quote:
            body = text.replace(self.quote, self.quote * 2)
        else:
            body = text.replace(self.escape, self.escape * 2).replace(
                self.quote, self.escape + self.quote
            )
        return f"{self.quote}{body}{self.quote}"

    def header_line(self, columns: Iterable[str]) -> str:
        """The quoted header line, without its line break."""
        return self.sep.join(self.quote_field(c) for c in columns)


TABLE = Dialect(name="table", escape="\\", trim=True, timestamp_format="yyyy-MM-dd HH:mm:ss")
REPORT = Dialect(name="report", escape='"', trim=False, timestamp_format="yyyy-MM-dd")
