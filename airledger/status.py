"""Status values for loads and requests. Numeric codes follow HTTP semantics."""

OK = 200
BAD_EVENT = 400
NOT_FOUND = 404
FAILED = 500

LOADED = "loaded"
ROLLED_BACK = "rolled_back"
IGNORED = "ignored"
SALVAGED = "salvaged"

IMPORTED = "imported"
REFUSED = "refused"

# Rollback reasons for files that could be read in full.
BAD_ENCODING = "bad_encoding"
BAD_LINE = "bad_line"
