"""Hungarian algorithm for small linear assignment problems."""

import numpy as np


def max_weight_assignment(weights: np.ndarray) -> list[int]:
    """Return each row's column in a maximum-weight assignment of a square matrix.

    Rows are added one at a time along the shortest augmenting path to an unassigned column.
    """
    size = len(weights)
    costs = weights.max(initial=0) - weights.astype(float)
    col_to_row = np.full(size, -1)
    for row in range(size):
        distances = costs[row].copy()
        predecessors = np.full(size, -1)
        visited = np.zeros(size, bool)
        while col_to_row[column := np.where(visited, np.inf, distances).argmin()] >= 0:
            visited[column] = True
            new_distances = distances[column] + costs[col_to_row[column]]
            is_shorter = ~visited & (new_distances < distances)
            distances[is_shorter], predecessors[is_shorter] = (
                new_distances[is_shorter],
                column,
            )

        # Update the reduced costs so that all stay non-negative and those on the path become 0.
        slack = distances[column] - distances[visited]
        costs[:, visited] += slack
        costs[col_to_row[visited]] -= slack[:, None]
        costs[row] -= distances[column]
        while (previous := predecessors[column]) >= 0:
            col_to_row[column], column = col_to_row[previous], previous
        col_to_row[column] = row
    return np.argsort(col_to_row).tolist()
