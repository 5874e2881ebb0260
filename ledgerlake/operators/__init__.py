"""DataFrame-to-DataFrame operators: rules, selections, joins and reports."""
