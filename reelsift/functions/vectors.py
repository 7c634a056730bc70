"""Vector arithmetic on array columns. Operations on known sizes are unrolled so that Spark can use code generation."""


def dot(left: str, right: str, size: int) -> str:
    """Compute the dot product of two vectors."""
    return (
        "("
        + " + ".join(f"get({left}, {i}) * get({right}, {i})" for i in range(size))
        + ")"
    )


def mean_vector(vector: str, size: int) -> str:
    """Aggregate a group's vectors into their element-wise mean, or a zero vector if all are null."""
    return (
        "array("
        + ", ".join(f"coalesce(avg({vector}[{i}]), 0D)" for i in range(size))
        + ")"
    )


def weighted_mean_vector(vector: str, weight: str, size: int) -> str:
    """Aggregate a group's vectors into their element-wise weighted mean. Weights must be positive."""
    return (
        "array("
        + ", ".join(
            f"sum({weight} * {vector}[{i}]) / sum({weight})" for i in range(size)
        )
        + ")"
    )


def l2_normalize(vector: str) -> str:
    """Scale a vector of any size to unit L2 norm. Zero vectors are unchanged."""
    return f"""aggregate({vector}, 0D, (squares, entry) -> squares + entry * entry,
        squares -> transform({vector}, entry -> if(squares > 0, entry / sqrt(squares), 0D)))"""


def vector_key(vector: str) -> str:
    """Serialise a vector as comma-separated values with six decimals and no exponent or negative zero."""
    return f"array_join(cast(cast({vector} AS array<decimal(38, 6)>) AS array<string>), ',')"
