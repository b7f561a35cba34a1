"""DataFrame operators: parsing, cleaning, star schema, reports, profiles, audits."""
