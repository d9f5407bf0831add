-- uses: _sold
SELECT line_id, order_time, if(working_hours = 1, NULL, 'outside_hours') AS reason FROM _sold
