"""Plan-shaping helpers shared by the operators: storage locations, distributed
prefix sums and skew-safe joins."""
