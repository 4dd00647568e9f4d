"""DataFrame -> DataFrame operators.

Each operator is declarative: it builds a plan from built-in expressions and
leaves the physical strategy to Catalyst.  Unless noted, an operator accepts a
batch or a streaming frame.
"""
