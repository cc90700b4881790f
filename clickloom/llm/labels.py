"""What the text models share about labelled documents."""


class NothingToLearnFrom(ValueError):
    """The labelled documents lack a class that the model needs."""
