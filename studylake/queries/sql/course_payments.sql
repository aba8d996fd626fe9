SELECT {text: orderid}, {money: discount paymoney}, {time: createtime}, {label: dt dn} FROM {records: course_pay_log}
