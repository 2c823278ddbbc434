"""Cost operators: lazy ``DataFrame -> DataFrame`` functions over the cost facts.

The facts are the cost records with ``cost`` rounded to the cent and its value
in whole cents in ``cost_cents`` (see :func:`costlens.functions.numeric.with_cents`);
every operator adds that column itself when it is missing.
"""
