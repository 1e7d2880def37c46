"""Generic DataFrame operators: deduplication, surrogate keys, slowly changing
dimensions, as-of lookups and integrity checks.  None of them knows the retail
schema; the plans package configures them."""
