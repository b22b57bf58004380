"""Normalization, reports and data quality checks for the shop's packed exports.

An export packs repeating groups into parallel comma-separated lists. A row is *ragged* if lists in
the same group differ in length, e.g. when a name contains a comma. Its values can't be aligned, so
every job excludes it. Duplicate rows are counted once. Empty strings, the literal 'NULL' and
malformed numbers and dates are parsed as null.
"""
