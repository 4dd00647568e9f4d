"""Running operators as continuous queries: sinks, output modes, row
writers, and bounded runs that drain what is available."""
