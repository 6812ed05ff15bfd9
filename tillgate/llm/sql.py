"""Helpers for building Spark SQL expressions over arrays."""


def let(body: str, **bindings: str) -> str:
    """Wrap ``body`` in named bindings that are each evaluated once. Later bindings may reference earlier ones.

    A column is not a substitute: the optimizer may inline it into a lambda and re-evaluate it for every element.
    """
    for name, value in reversed(bindings.items()):
        body = f"transform(array({value}), {name} -> {body})[0]"
    return body


def prefix_scan(values: str, combine: str) -> str:
    """Build SQL for an O(n log n) inclusive scan of an array, using an associative ``combine`` of ``x`` and ``y``."""
    step = let(combine, y="so_far[place - stride]")
    strides = "transform(sequence(0, int(log2(size(items) + 1))), power -> shiftleft(1, power))"
    merge = f"(so_far, stride) -> transform(so_far, (x, place) -> if(place < stride, x, {step}))"
    return let(f"aggregate({strides}, items, {merge})", items=values)
