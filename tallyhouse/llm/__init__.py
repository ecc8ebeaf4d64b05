"""Operators that prepare text for training language models. Nothing else in the library depends on them."""

from tallyhouse.session import register_pickle_by_value

register_pickle_by_value(__name__)
