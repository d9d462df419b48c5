"""tessera: Spark jobs for segmented fixed-width record files.

Record files hold one record per line; each line is a chain of tagged
fixed-width segments. tessera parses such files into tables, composes views
over their segments, converts records into a second fixed-width layout from a
declarative field mapping, repairs codes and payment dates, replaces ids,
bank accounts and addresses reproducibly, and writes ordered delivery files
with header, running totals and trailer, plus an old-to-new id crosswalk that
joins to a test-case catalogue.

Every operator is a DataFrame transformation; layouts, mappings and code
lists are parameters, so the same operators serve other segmented formats.
"""

__version__ = "0.1.0"
