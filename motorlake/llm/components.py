"""Connected components and the shared checkpoint folder, as the rest of the library has them."""

from motorlake.operators.components import connected_components, ensure_checkpoint_folder

__all__ = ["connected_components", "ensure_checkpoint_folder"]
