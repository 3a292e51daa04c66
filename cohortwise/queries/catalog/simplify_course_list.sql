SELECT code, name FROM course_catalog WHERE regexp_matches(code, '^(AI|CS|DS|HU|IS|IT|MA|ST|TR)')
