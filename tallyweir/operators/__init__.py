"""DataFrame transformations. None of them writes output or depends on the current time."""
