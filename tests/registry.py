"""Query name to plan function, by the plan modules' public names."""

from eventide.plans import codes, eventtime, feeds, words

MODULES = [words, eventtime, codes, feeds]


def plan(name: str):
    for m in MODULES:
        fn = getattr(m, name, None)
        if callable(fn):
            return fn
    raise KeyError(name)
