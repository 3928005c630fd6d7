SELECT *, NULL::DOUBLE AS popularite FROM candidate_entries
