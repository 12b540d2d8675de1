"""Table operators: domain-agnostic DataFrame transformations.

Every operator stays correct and parallel under heavy key skew.
"""
