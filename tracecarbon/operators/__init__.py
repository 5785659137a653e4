"""DataFrame operators of the survey and trace pipeline.

Modules:

* ``cleaning``    stage one for persons and trips
* ``trips``       mode categories, trip complexity, declared intervals
* ``points``      typing, validation and de-duplication of trace rows
* ``ordered``     previous-row and forward-fill without whole-group tasks
* ``matching``    bucketed left interval join of points to trips
* ``trajectory``  previous points, distances and the pooled chain
* ``emissions``   CO2 of segments, trips and persons
* ``reports``     population, group and top-k reports
* ``quality``     data-quality, coverage and retention reports
* ``distribution`` exact ranks, deciles, Gini and approximate quantiles
* ``survey``      declared-trip analyses (zones, sequences, shares)
* ``places``      grids, home cells, stay points and recurring places
* ``mode_model``  learning the main-mode category from GPS features
"""
