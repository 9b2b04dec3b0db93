"""Select models from the dependency graph."""

from collections.abc import Iterable
from fnmatch import fnmatchcase

from tallyhouse.plans.models import MODELS, Model


def ancestors(name: str) -> set[str]:
    """Return the names of a model's direct and transitive upstream dependencies."""
    parents = MODELS[name].parents
    return set(parents).union(*map(ancestors, parents))


def descendants(name: str) -> set[str]:
    """Return the names of a model's direct and transitive downstream dependents."""
    return {candidate for candidate in MODELS if name in ancestors(candidate)}


def get_dependency_depth(name: str) -> int:
    """Return the length of a model's longest upstream dependency chain."""
    return max(
        (get_dependency_depth(parent) + 1 for parent in MODELS[name].parents), default=0
    )


def select(selectors: Iterable[str]) -> list[Model]:
    """Return the models matching any selector, in dependency order.

    A selector is a model name or a glob pattern such as ``gold_*``. A leading ``+`` includes all
    upstream models, and a trailing ``+`` includes all downstream models.
    """
    selected = set()
    for selector in selectors:
        matches = [name for name in MODELS if fnmatchcase(name, selector.strip("+"))]
        if not matches:
            raise ValueError(f"No model matches {selector!r}")
        selected.update(matches)
        if selector.startswith("+"):
            selected.update(*map(ancestors, matches))
        if selector.endswith("+"):
            selected.update(*map(descendants, matches))
    return [model for name, model in MODELS.items() if name in selected]
