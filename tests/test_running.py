import random

import pytest

from rivulet.operators.joins import join_nation_customer
from rivulet.sources.tables import read_source


def test_copied_nations_join_like_single_ones(spark, sf):
    nation, customer = read_source(spark, sf, "nation"), read_source(spark, sf, "customer")
    once, spread = (join_nation_customer(nation, customer, nation_copies=n) for n in (1, 7))
    assert spread.columns == once.columns
    assert spread.exceptAll(once).isEmpty() and once.exceptAll(spread).isEmpty()
