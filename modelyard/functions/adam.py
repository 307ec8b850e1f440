"""The Adam optimiser (Kingma and Ba, 2015)."""

from dataclasses import dataclass

import numpy as np


@dataclass
class AdamOptimizer:
    """Adam state for one weight array. Call it with each gradient to get the update to subtract."""

    rate: float
    mean_decay: float = 0.9
    square_decay: float = 0.999
    epsilon: float = 1e-7
    steps: int = 0
    mean: np.ndarray | float = 0.0
    square: np.ndarray | float = 0.0

    def __call__(self, gradient: np.ndarray) -> np.ndarray:
        self.steps += 1
        self.mean = self.mean_decay * self.mean + (1 - self.mean_decay) * gradient
        self.square = (
            self.square_decay * self.square
            + (1 - self.square_decay) * gradient * gradient
        )
        m_hat = self.mean / (1 - self.mean_decay**self.steps)
        v_hat = self.square / (1 - self.square_decay**self.steps)
        return self.rate * m_hat / (np.sqrt(v_hat) + self.epsilon)
