"""DataFrame-to-DataFrame operators: pages, links, outdatedness, audits, state, graphs."""
