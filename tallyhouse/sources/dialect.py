"""CSV dialects: the delimiter and quoting rules of a source.

A quote opens a quoted field only at the start of the field. Inside it, a doubled quote is an escaped quote and an
unescaped quote closes it. Any other quote, and any text between a closing quote and the next delimiter, is literal.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

_ENCODINGS = ("UTF-8", "ISO-8859-1")

# In these patterns, the comma and double quote are placeholders for the dialect's delimiter and quote character.
_QUOTED_TEXT_PATTERN = r'(?:[^"]++|"")*+'
_COMPLETE_FIELDS_PATTERN = (
    rf'(?:[^"]++|(?<![^,])"{_QUOTED_TEXT_PATTERN}"|(?<=[^,])")*+\z'
)


@dataclass(frozen=True)
class Dialect:
    """CSV reader options for a dataset. The defaults match the published extracts."""

    delimiter: str = ","
    quote: str = '"'
    header: bool = True
    encoding: str = "UTF-8"

    def __post_init__(self) -> None:
        if (
            len(self.delimiter) != 1
            or len(self.quote) != 1
            or len({self.delimiter, self.quote, "\r", "\n"}) < 4
        ):
            raise ValueError(
                "The delimiter and the quote must be two different characters, and no line ends"
            )
        if self.encoding not in _ENCODINGS:
            raise ValueError(f"The encoding must be one of {_ENCODINGS}")

    def decoded(self, line: Column) -> Column:
        """Decode a line's raw bytes using the dialect's encoding."""
        return (
            line
            if self.encoding == "UTF-8"
            else F.decode(line.cast("binary"), self.encoding)
        )

    def encoded(self, text: Column) -> Column:
        """Encode text using the dialect's encoding. This is the inverse of ``decoded``."""
        return (
            text
            if self.encoding == "UTF-8"
            else F.encode(text, self.encoding).cast("string")
        )

    def ends_in_quotes(self, text: Column, starts_in_quotes: bool = False) -> Column:
        """Return whether the text ends inside an unclosed quoted field."""
        prefix_pattern = f'{_QUOTED_TEXT_PATTERN}"' if starts_in_quotes else ""
        return ~text.rlike(self._own(rf"\A{prefix_pattern}{_COMPLETE_FIELDS_PATTERN}"))

    def closes_quotes(self, line: Column, at_field_end: bool) -> Column:
        """Return whether the line closes an already open quoted field, optionally only at a delimiter or line end."""
        suffix_pattern = r"(?:,|\r?\z)" if at_field_end else ""
        return line.rlike(self._own(rf'\A{_QUOTED_TEXT_PATTERN}"{suffix_pattern}'))

    def values(self, record: Column) -> Column:
        """Parse a record into an array of values, using the same rules for any length, field count or content."""
        quoted_field_pattern = self._own(rf'(?s)\A"({_QUOTED_TEXT_PATTERN})"?(.*)')

        def unquote_field(field: Column) -> Column:
            inner = field.substr(F.lit(2), F.length(field) - 2)
            quoted_text, trailing_text = (
                F.regexp_extract(field, quoted_field_pattern, group) for group in (1, 2)
            )
            return (
                F.when(~field.startswith(self.quote), field)
                .when(field.endswith(self.quote) & ~inner.contains(self.quote), inner)
                .otherwise(
                    F.concat(
                        F.replace(
                            quoted_text, F.lit(2 * self.quote), F.lit(self.quote)
                        ),
                        trailing_text,
                    )
                )
            )

        field_pattern = F.lit(self._own(rf',((?:"{_QUOTED_TEXT_PATTERN}"?)?+[^,]*+)'))
        fields = F.regexp_extract_all(
            F.concat(F.lit(self.delimiter), record), field_pattern, 1
        )
        split_fields = F.split(record, re.escape(self.delimiter))
        return F.when(
            record.contains(self.quote), F.transform(fields, unquote_field)
        ).otherwise(split_fields)

    def _own(self, pattern: str) -> str:
        replacements = {",": self.delimiter, '"': self.quote}
        return pattern.translate(
            {
                ord(placeholder): rf"\x{{{ord(char):x}}}"
                for placeholder, char in replacements.items()
            }
        )
