"""Text preparation for training corpora: language, quality and toxicity
models, duplicate and leak removal, secrets, vector search, chat formatting
and sequence packing."""

from clickloom._tasks import ship_with_tasks

ship_with_tasks(__name__)
